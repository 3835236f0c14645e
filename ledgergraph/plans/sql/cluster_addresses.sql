SELECT id, component FROM clusters
