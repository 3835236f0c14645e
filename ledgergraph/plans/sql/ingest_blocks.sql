SELECT txid, raw_txid, height, tx_index, block_hash, "time", n_tx,
       list_transform(vin, lambda x: {'coinbase': x.coinbase, 'txid': x.txid, 'vout': x.vout}) AS vin,
       list_transform(vout, lambda o: {'n': o.n,
         'value_sat': CAST(round(CAST(o."value" AS DECIMAL(38, 12)) * 100000000) AS BIGINT),
         'addresses': o.scriptPubKey.addresses}) AS vout
FROM transactions
