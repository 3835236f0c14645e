, span AS (
  SELECT min(height) AS lo, max(height) AS hi FROM transactions
), ends AS (
  SELECT DISTINCT lo + k * (hi - lo) // 10 AS height_to FROM span, range(1, 11) t(k)
), dated AS (
  SELECT e.height_to, i.txid, o.address
  FROM ends e JOIN inputs i ON i.height <= e.height_to
  JOIN outputs o ON i.v.coinbase IS NULL AND i.v.txid = o.txid AND i.v.vout = o.n AND o.height <= e.height_to
  WHERE o.address IS NOT NULL
), stars AS (
  SELECT DISTINCT d.height_to, d.address AS src, a.anchor AS dst
  FROM dated d JOIN (SELECT height_to, txid, min(address) AS anchor FROM dated GROUP BY ALL) a USING (height_to, txid)
), pairs AS (
  SELECT height_to, src, dst FROM stars UNION SELECT height_to, dst, src FROM stars
), grown(height_to, id, label) AS (
  SELECT DISTINCT height_to, address, address FROM dated
  UNION
  SELECT p.height_to, p.dst, g.label FROM grown g JOIN pairs p ON p.height_to = g.height_to AND p.src = g.id
  WHERE g.label < p.dst
), sized AS (
  SELECT height_to, component, count(*) AS size
  FROM (SELECT height_to, id, min(label) AS component FROM grown GROUP BY ALL) GROUP BY ALL
)
SELECT e.height_to, CAST(coalesce(sum(size), 0) AS BIGINT) AS n_addresses, count(size) AS n_clusters,
       coalesce(max(size), 0) AS largest_cluster
FROM ends e LEFT JOIN sized USING (height_to) GROUP BY e.height_to
