-- The service's figures per quarter of an hour.
SELECT time_bucket(INTERVAL 15 MINUTES, responded_at) AS window_start, count(*) AS calls,
    count(*) FILTER (http_status IN (200, 404)) AS answered, count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (http_status IS NULL) AS transport_failures,
    avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM (SELECT DISTINCT * FROM lookup_responses)
GROUP BY ALL
