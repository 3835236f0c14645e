, payments AS (
  SELECT o.txid, o.height, o.value_sat, p.component AS payer, coalesce(c.component, o.address) AS payee
  FROM outputs o JOIN anchors a USING (txid) JOIN clusters p ON p.id = a.anchor LEFT JOIN clusters c ON c.id = o.address
  WHERE o.address IS NOT NULL
)
SELECT payer, payee, count(DISTINCT txid) AS n_transactions, count(*) AS n_outputs,
       CAST(sum(value_sat) AS BIGINT) AS paid_sat, min(height) AS first_height, max(height) AS last_height
FROM payments WHERE payer <> payee GROUP BY payer, payee
