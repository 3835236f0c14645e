SELECT txid, input_index, height, "time", n_tx, v.coinbase AS coinbase, v.txid AS prev_txid, v.vout AS prev_n FROM inputs
