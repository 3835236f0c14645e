SELECT txid, input_index, height, "time", n_tx, coinbase, prev_txid, prev_n, value_sat, address, status FROM resolved
