, spent_outputs AS (
  SELECT DISTINCT v.txid AS txid, v.vout AS n FROM inputs WHERE v.coinbase IS NULL AND v.txid IS NOT NULL
), sums AS (
  SELECT c.component, CAST(sum(o.value_sat) AS BIGINT) AS received_sat,
         CAST(coalesce(sum(o.value_sat) FILTER (WHERE s.txid IS NOT NULL), 0) AS BIGINT) AS spent_sat
  FROM outputs o JOIN clusters c ON c.id = o.address LEFT JOIN spent_outputs s ON s.txid = o.txid AND s.n = o.n
  GROUP BY c.component
)
SELECT component, n_addresses, received_sat, spent_sat, received_sat - spent_sat AS balance_sat
FROM cluster_sizes JOIN sums USING (component)
