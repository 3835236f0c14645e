, mixers AS (
  SELECT txid FROM transactions WHERE lower(txid) IN (SELECT txid_key FROM coinjoins)
), parents AS (
  SELECT DISTINCT i.txid, o.txid AS parent
  FROM inputs i JOIN outputs o ON i.v.coinbase IS NULL AND i.v.txid = o.txid AND i.v.vout = o.n
  WHERE i.txid NOT IN (SELECT txid FROM mixers)
), walks(txid, hops) AS (
  SELECT txid, CAST(0 AS BIGINT) FROM mixers
  UNION
  SELECT p.txid, w.hops + 1 FROM walks w JOIN parents p ON p.parent = w.txid
), spent_outputs AS (
  SELECT DISTINCT v.txid AS txid, v.vout AS n FROM inputs WHERE v.coinbase IS NULL AND v.txid IS NOT NULL
)
SELECT o.txid, o.n, o.address, o.value_sat, h.hops, s.txid IS NOT NULL AS is_spent
FROM outputs o JOIN (SELECT txid, min(hops) AS hops FROM walks GROUP BY txid) h ON h.txid = o.txid
LEFT JOIN spent_outputs s ON s.txid = o.txid AND s.n = o.n
