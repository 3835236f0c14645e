SELECT CAST(requested_at AS DATE) AS day, count(DISTINCT request_id) AS n_requests,
       count(*) FILTER (WHERE input_addr IN (SELECT id FROM clusters)) AS n_hits_raw,
       count(*) FILTER (WHERE cleaned IN (SELECT id FROM clusters)) AS n_hits_cleaned
FROM cleaned_requests GROUP BY 1
