SELECT a.component AS component_a, b.component AS component_b, count(*) AS n_shared,
       any_value(sa.n_addresses) AS n_a, any_value(sb.n) AS n_b
FROM clusters a JOIN strict_clusters b USING (id)
JOIN cluster_sizes sa ON sa.component = a.component
JOIN (SELECT component, count(*) AS n FROM strict_clusters GROUP BY component) sb ON sb.component = b.component
GROUP BY a.component, b.component
