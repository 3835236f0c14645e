SELECT row_number() OVER (ORDER BY count(DISTINCT request_id) DESC, cleaned) AS rank, cleaned AS address,
       count(DISTINCT request_id) AS n_requests, count(DISTINCT session_id) AS n_sessions
FROM cleaned_requests WHERE kind = 'address' GROUP BY cleaned
ORDER BY n_requests DESC, cleaned LIMIT 10
