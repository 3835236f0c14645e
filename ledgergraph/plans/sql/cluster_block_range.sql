SELECT id, min(label) AS component FROM (
  WITH RECURSIVE bounds AS (
    SELECT quantile_disc(height, 0.5) AS lo, max(height) AS hi FROM (SELECT DISTINCT height FROM transactions)
  ), range_spent AS (
    SELECT i.txid, o.address FROM inputs i CROSS JOIN bounds b
    JOIN outputs o ON i.v.coinbase IS NULL AND i.v.txid = o.txid AND i.v.vout = o.n AND o.height <= b.hi
    WHERE i.height BETWEEN b.lo AND b.hi AND o.address IS NOT NULL
  ), range_vertices AS (
    SELECT DISTINCT address AS id FROM range_spent
  ), range_anchors AS (
    SELECT txid, min(address) AS anchor FROM range_spent GROUP BY txid
  ), range_edges AS (
    SELECT DISTINCT r.address AS src, a.anchor AS dst FROM range_spent r JOIN range_anchors a USING (txid)
    WHERE r.address <> a.anchor
  ), range_links AS (
    SELECT src, dst FROM range_edges UNION SELECT dst, src FROM range_edges
  ), range_reach(id, label) AS (
    SELECT id, id FROM range_vertices
    UNION
    SELECT l.dst, r.label FROM range_reach r JOIN range_links l ON l.src = r.id WHERE r.label < l.dst
  )
  SELECT * FROM range_reach WHERE id IN (SELECT id FROM range_vertices)
) GROUP BY id
