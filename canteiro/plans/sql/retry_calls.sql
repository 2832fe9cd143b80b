-- The calls that a retry of the failed keys makes, and the wait after each.
WITH calls AS (
    SELECT cnpj, attempt, http_status, retry_after, coalesce(verdict, 'retry') AS verdict,
        coalesce(min(attempt) FILTER (verdict <> 'retry') OVER (PARTITION BY cnpj), 10) AS last_attempt
    FROM (SELECT cnpj, unnest(range(1, 11))::INT AS attempt FROM companies WHERE status_consulta = 'erro')
    LEFT JOIN (FROM {{judged_calls}} WHERE pass_no = 2) USING (cnpj, attempt))
SELECT cnpj, attempt, http_status, verdict,
    CASE WHEN attempt = last_attempt THEN NULL
        WHEN http_status <> 200 AND regexp_full_match(retry_after, '[0-9]+') THEN least(retry_after::DOUBLE, 60)
        ELSE least(2 ** (attempt - 1), 30) END AS wait_seconds
FROM calls WHERE attempt <= last_attempt
