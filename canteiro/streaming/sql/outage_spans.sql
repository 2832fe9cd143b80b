-- Runs of failed calls of one kind that are at most a minute apart.
WITH failures AS (
    SELECT DISTINCT *, if(http_status = 429, 'throttled', 'failing') AS kind
    FROM lookup_responses WHERE http_status IS NULL OR http_status IN (429, 500, 502, 503, 504)),
marked AS (
    SELECT *,
        responded_at > lag(responded_at) OVER (PARTITION BY kind ORDER BY responded_at) + INTERVAL 60 SECONDS AS opens
    FROM failures)
SELECT kind, min(responded_at) AS started_at, max(responded_at) AS ended_at, count(*) AS calls,
    count(DISTINCT cnpj) AS companies
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY kind ORDER BY responded_at) AS span FROM marked)
GROUP BY kind, span
