-- standalone
SELECT time_bucket(INTERVAL 1 hour, requested_at) AS window_start,
       time_bucket(INTERVAL 1 hour, requested_at) + INTERVAL 1 hour AS window_end,
       count(DISTINCT request_id) AS n_requests, count(DISTINCT session_id) AS n_sessions
FROM lookup_requests GROUP BY 1, 2
