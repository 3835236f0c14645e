SELECT component, n_addresses FROM cluster_sizes
