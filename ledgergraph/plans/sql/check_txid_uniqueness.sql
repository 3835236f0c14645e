SELECT 'txid' AS key_column, txid AS value, count(*) AS n FROM transactions GROUP BY txid HAVING count(*) > 1
UNION ALL
SELECT 'raw_txid', raw_txid, count(*) FROM transactions GROUP BY raw_txid HAVING count(*) > 1
