SELECT r.request_id, r.requested_at, r.input_addr, c.component, coalesce(s.n_addresses, 0) AS n_members
FROM requests r LEFT JOIN clusters c ON c.id = r.input_addr LEFT JOIN cluster_sizes s ON s.component = c.component
