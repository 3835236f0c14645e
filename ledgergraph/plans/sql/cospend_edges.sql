SELECT src, dst FROM edges
