SELECT id, component FROM clusters ORDER BY component, id LIMIT 1000
