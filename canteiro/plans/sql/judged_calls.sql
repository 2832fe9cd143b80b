-- Every logged call once, with its verdict.
SELECT DISTINCT *,
    CASE WHEN http_status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' THEN 'ok'
        WHEN http_status = 404 THEN 'nao_encontrado'
        WHEN http_status IS NULL OR http_status IN (200, 429, 500, 502, 503, 504) THEN 'retry'
        ELSE 'erro' END AS verdict
FROM lookup_responses
