-- The fields and JSON types in all valid payloads.
WITH objects AS (
    SELECT cnpj, responded_at, '' AS prefix, if(verdict = 'ok', body, NULL)::JSON AS holder FROM {{judged_calls}}
    UNION ALL
    SELECT cnpj, responded_at, 'qsa.', unnest(json_extract(if(verdict = 'ok', body, NULL), '$.qsa[*]'))
    FROM {{judged_calls}})
SELECT prefix || member.key AS field,
    CASE WHEN member.type = 'VARCHAR' THEN 'string' WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type) END AS json_type,
    count(*) AS occurrences, count(DISTINCT cnpj) AS companies,
    min(responded_at) AS first_seen, max(responded_at) AS last_seen
FROM (FROM objects WHERE json_type(holder) = 'OBJECT'), LATERAL json_each(holder) member
GROUP BY ALL
