SELECT 'output' AS side, txid, n AS position, txid || '-' || CAST(n AS VARCHAR) AS outpoint FROM outputs
UNION ALL
SELECT 'input', txid, input_index, v.txid || '-' || CAST(v.vout AS VARCHAR) FROM inputs
