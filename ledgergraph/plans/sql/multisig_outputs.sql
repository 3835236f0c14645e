SELECT o.address AS label, CAST(len(string_split(o.address, ' | ')) AS BIGINT) AS n_members,
       count(*) AS n_outputs,
       coalesce(any_value(s.n_spent), 0) AS n_spent
FROM outputs o LEFT JOIN (SELECT address, count(*) AS n_spent FROM resolved WHERE status = 'resolved' GROUP BY address) s
  ON s.address = o.address
WHERE o.address LIKE '% | %' GROUP BY o.address
