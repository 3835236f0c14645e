, spends AS (
  SELECT r.txid, r.address, r.value_sat, row_number() OVER (
      PARTITION BY r.prev_txid, r.prev_n ORDER BY t.height, t.tx_index, r.input_index) AS nth
  FROM resolved r JOIN transactions t USING (txid) WHERE r.status = 'resolved'
), moves AS (
  SELECT txid, address, coalesce(value_sat, 0) AS received, CAST(0 AS BIGINT) AS spent FROM outputs WHERE address IS NOT NULL
  UNION ALL
  SELECT txid, address, 0, CASE WHEN nth = 1 THEN coalesce(value_sat, 0) ELSE 0 END FROM spends
), lines AS (
  SELECT c.component, m.txid, sum(received) AS received_sat, sum(spent) AS spent_sat
  FROM moves m JOIN clusters c ON c.id = m.address GROUP BY c.component, m.txid
)
SELECT component, txid, height, "time", CAST(received_sat AS BIGINT) AS received_sat, CAST(spent_sat AS BIGINT) AS spent_sat,
       CAST(sum(received_sat - spent_sat) OVER (PARTITION BY component ORDER BY height, tx_index) AS BIGINT) AS balance_sat
FROM lines JOIN transactions USING (txid)
