SELECT max(clst_size) AS max_size, max(clst_num) AS max_count FROM histogram
