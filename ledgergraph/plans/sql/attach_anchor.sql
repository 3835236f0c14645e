SELECT r.txid, r.input_index, r.address, r.status, a.anchor FROM resolved r LEFT JOIN anchors a USING (txid)
