SELECT t.txid AS raw_txid, height, tx_index, block_hash, "time", n_tx,
       list_transform(coalesce(t.vin, []), lambda x: {'coinbase': x.coinbase, 'txid': x.txid, 'vout': x.vout}) AS vin,
       list_transform(coalesce(t.vout, []), lambda o: {'n': o.n,
         'value_sat': CAST(round(CAST(o."value" AS DECIMAL(38, 12)) * 100000000) AS BIGINT),
         'addresses': o.scriptPubKey.addresses}) AS vout
FROM (SELECT height, hash AS block_hash, "time", nTx AS n_tx,
             CAST(generate_subscripts(tx, 1) - 1 AS BIGINT) AS tx_index, unnest(tx) AS t FROM blocks WHERE len(tx) > 0)
