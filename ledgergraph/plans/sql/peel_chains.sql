, peels AS (
  SELECT txid, height, vin[1].txid AS prev_txid, vin[1].vout AS prev_n
  FROM transactions WHERE len(vin) = 1 AND len(vout) = 2 AND vin[1].coinbase IS NULL AND vin[1].txid IS NOT NULL
), sides AS (
  SELECT o.txid, o.n, o.value_sat, row_number() OVER (PARTITION BY o.txid ORDER BY o.value_sat DESC, o.n) AS side
  FROM outputs o JOIN peels USING (txid)
), split AS (
  SELECT p.*, c.n AS carried_n, c.value_sat AS carried_sat, r.value_sat AS peeled_sat
  FROM peels p JOIN sides c ON c.txid = p.txid AND c.side = 1 JOIN sides r ON r.txid = p.txid AND r.side = 2
), follows AS (
  SELECT a.txid AS before, min(b.txid) AS txid
  FROM split a JOIN split b ON b.prev_txid = a.txid AND b.prev_n = a.carried_n GROUP BY a.txid
), runs(first_txid, last_txid, n_peels, peeled_sat) AS (
  SELECT txid, txid, CAST(1 AS BIGINT), peeled_sat FROM split WHERE txid NOT IN (SELECT txid FROM follows)
  UNION ALL
  SELECT r.first_txid, f.txid, r.n_peels + 1, r.peeled_sat + s.peeled_sat
  FROM runs r JOIN follows f ON f.before = r.last_txid JOIN split s ON s.txid = f.txid
)
SELECT r.first_txid, r.last_txid, r.n_peels, a.height AS first_height, b.height AS last_height, r.peeled_sat, b.carried_sat
FROM runs r JOIN split a ON a.txid = r.first_txid JOIN split b ON b.txid = r.last_txid
WHERE r.n_peels > 1 AND r.last_txid NOT IN (SELECT before FROM follows)
