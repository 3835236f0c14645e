SELECT height, hash, CASE WHEN tx IS NOT NULL THEN CAST(len(tx) AS BIGINT) END AS n_tx FROM (SELECT DISTINCT * FROM blocks)
