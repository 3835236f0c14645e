SELECT raw_txid, height, tx_index, txid FROM transactions
