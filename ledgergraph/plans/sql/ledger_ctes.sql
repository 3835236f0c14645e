-- Shared definitions over the views blocks and known_duplicates: the typed
-- transactions, their inputs and outputs, resolved inputs, the co-spend graph
-- and the clusters (smallest reachable address, by recursive reachability).
WITH RECURSIVE dblocks AS (
  SELECT DISTINCT ON (hash, height) * FROM blocks WHERE len(tx) > 0
), txs AS (
  SELECT height, hash AS block_hash, "time", nTx AS n_tx,
         CAST(generate_subscripts(tx, 1) - 1 AS BIGINT) AS tx_index, unnest(tx) AS t
  FROM dblocks
), transactions AS (
  SELECT CASE WHEN t.txid IN (SELECT txid FROM known_duplicates)
              THEN t.txid || '-' || CAST(height AS VARCHAR) ELSE t.txid END AS txid,
         t.txid AS raw_txid, height, tx_index, block_hash, "time", n_tx,
         coalesce(t.vin, []) AS vin, coalesce(t.vout, []) AS vout
  FROM txs
), inputs AS (
  SELECT txid, CAST(generate_subscripts(vin, 1) - 1 AS BIGINT) AS input_index, height, "time", n_tx,
         unnest(vin) AS v
  FROM transactions
), outputs AS (
  SELECT txid, o.n AS n, height,
         CAST(round(CAST(o."value" AS DECIMAL(38, 12)) * 100000000) AS BIGINT) AS value_sat,
         CASE WHEN len(list_filter(o.scriptPubKey.addresses, lambda a: a IS NOT NULL)) > 0
              THEN array_to_string(list_filter(o.scriptPubKey.addresses, lambda a: a IS NOT NULL), ' | ')
         END AS address
  FROM (SELECT txid, height, unnest(vout) AS o FROM transactions)
), resolved AS (
  SELECT i.txid, i.input_index, i.height, i."time", i.n_tx, i.v.coinbase AS coinbase,
         i.v.txid AS prev_txid, i.v.vout AS prev_n,
         CASE WHEN i.v.coinbase IS NULL AND i.v.txid IS NOT NULL THEN o.value_sat END AS value_sat,
         CASE WHEN i.v.coinbase IS NULL AND i.v.txid IS NOT NULL THEN o.address END AS address,
         CASE WHEN i.v.coinbase IS NOT NULL OR i.v.txid IS NULL THEN 'coinbase'
              WHEN o.txid IS NULL THEN 'missing'
              WHEN o.address IS NULL THEN 'no_address'
              ELSE 'resolved' END AS status
  FROM inputs i LEFT JOIN outputs o
    ON i.v.coinbase IS NULL AND i.v.txid = o.txid AND i.v.vout = o.n
), anchors AS (
  SELECT txid, min(address) AS anchor FROM resolved WHERE status = 'resolved' GROUP BY txid
), vertices AS (
  SELECT DISTINCT address AS id FROM resolved WHERE status = 'resolved' AND address IS NOT NULL
), edges AS (
  SELECT DISTINCT r.address AS src, a.anchor AS dst
  FROM resolved r JOIN anchors a USING (txid)
  WHERE r.status = 'resolved' AND r.address <> a.anchor
), links AS (
  SELECT src, dst FROM edges UNION SELECT dst, src FROM edges
), reach(id, label) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT l.dst, r.label FROM reach r JOIN links l ON l.src = r.id WHERE r.label < l.dst
), clusters AS (
  SELECT id, min(label) AS component FROM reach WHERE id IN (SELECT id FROM vertices) GROUP BY id
), strict_anchors AS (
  SELECT txid, min(address) FILTER (WHERE status = 'resolved') AS anchor FROM resolved GROUP BY txid
  HAVING count(*) FILTER (WHERE status IN ('missing', 'no_address')) = 0
), strict_edges AS (
  SELECT DISTINCT r.address AS src, a.anchor AS dst
  FROM resolved r JOIN strict_anchors a USING (txid)
  WHERE r.status = 'resolved' AND r.address <> a.anchor
), strict_links AS (
  SELECT src, dst FROM strict_edges UNION SELECT dst, src FROM strict_edges
), strict_reach(id, label) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT l.dst, r.label FROM strict_reach r JOIN strict_links l ON l.src = r.id WHERE r.label < l.dst
), strict_clusters AS (
  SELECT id, min(label) AS component FROM strict_reach WHERE id IN (SELECT id FROM vertices) GROUP BY id
), coinjoins AS (
  SELECT txid_key FROM (
    SELECT lower(trim(txid)) AS txid_key, max(is_coinjoin) AS verdict, reviewed_at,
           max(reviewed_at) OVER (PARTITION BY lower(trim(txid))) AS latest
    FROM tx_reviews GROUP BY lower(trim(txid)), reviewed_at)
  WHERE reviewed_at = latest AND verdict = 1
), free_edges AS (
  SELECT DISTINCT r.address AS src, a.anchor AS dst
  FROM resolved r JOIN anchors a USING (txid)
  WHERE r.status = 'resolved' AND r.address <> a.anchor
    AND lower(r.txid) NOT IN (SELECT txid_key FROM coinjoins)
), free_links AS (
  SELECT src, dst FROM free_edges UNION SELECT dst, src FROM free_edges
), free_reach(id, label) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT l.dst, r.label FROM free_reach r JOIN free_links l ON l.src = r.id WHERE r.label < l.dst
), requests AS (
  SELECT DISTINCT ON (request_id) * FROM lookup_requests
), cleaned_requests AS (
  SELECT *, CASE
      WHEN cleaned IS NULL OR cleaned = '' THEN 'empty'
      WHEN regexp_full_match(cleaned, '[0-9a-fA-F]{64}') THEN 'txid'
      WHEN regexp_full_match(cleaned, '[13][1-9A-HJ-NP-Za-km-z]{25,34}')
        OR regexp_full_match(cleaned, 'bc1[02-9ac-hj-np-z]{11,71}') THEN 'address'
      ELSE 'invalid' END AS kind
  FROM (SELECT *, regexp_replace(input_addr,
      -- Unicode White_Space, then the zero-width characters U+200B to U+200D and U+FEFF
      '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{200B}-\x{200D}\x{FEFF}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{200B}-\x{200D}\x{FEFF}]+$',
      '', 'g') AS cleaned FROM requests)
), cluster_sizes AS (
  SELECT component, count(*) AS n_addresses FROM clusters GROUP BY component
), histogram AS (
  SELECT n_addresses AS clst_size, count(*) AS clst_num FROM cluster_sizes GROUP BY n_addresses
), flat AS (
  SELECT txid, height, "time", n_tx,
    coalesce(array_to_string(list_transform(vin, lambda x: x.coinbase), ','), '') AS vin_coinbase,
    coalesce(array_to_string(list_transform(vin, lambda x: x.txid), ','), '') AS vin_txid,
    coalesce(array_to_string(list_transform(vin, lambda x: CAST(x.vout AS VARCHAR)), ','), '') AS vin_vout,
    coalesce(array_to_string(list_transform(vout, lambda o:
      CASE WHEN o."value" IS NOT NULL THEN printf('%d.%08d',
        CAST(round(CAST(o."value" AS DECIMAL(38, 12)) * 100000000) AS BIGINT) // 100000000,
        CAST(round(CAST(o."value" AS DECIMAL(38, 12)) * 100000000) AS BIGINT) % 100000000) END), ','), '') AS vout_value,
    coalesce(array_to_string(list_transform(vout, lambda o: CAST(o.n AS VARCHAR)), ','), '') AS vout_n,
    '[' || coalesce(array_to_string(list_filter(list_transform(vout, lambda o:
        CASE WHEN len(list_filter(o.scriptPubKey.addresses, lambda a: a IS NOT NULL)) > 0
             THEN array_to_string(list_filter(o.scriptPubKey.addresses, lambda a: a IS NOT NULL), ' | ') END),
      lambda l: l IS NOT NULL), ', '), '') || ']' AS vout_addresses
  FROM transactions
)
