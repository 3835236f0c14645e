SELECT raw_txid AS value, count(*) AS n FROM transactions GROUP BY raw_txid HAVING count(*) > 1
