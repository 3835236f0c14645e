SELECT status, count(*) AS n_inputs, count(DISTINCT txid) AS n_transactions FROM resolved GROUP BY status
