SELECT id, component FROM strict_clusters
