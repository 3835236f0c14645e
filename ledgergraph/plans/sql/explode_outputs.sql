SELECT txid, n, height, value_sat, address FROM outputs
