SELECT row_number() OVER (ORDER BY n_addresses DESC, component) AS rank, component, n_addresses
FROM cluster_sizes ORDER BY n_addresses DESC, component LIMIT 20
