SELECT clst_size, clst_num FROM histogram
