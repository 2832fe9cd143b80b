-- Dates and amounts in successful payloads that cannot be read.
WITH members AS (
    SELECT cnpj, unnest(['capital_social', 'data_inicio_atividade']) AS field, if(verdict = 'ok', body, NULL) AS holder
    FROM {{deciding_calls}} WHERE pass_no = 1
    UNION ALL SELECT cnpj, 'data_entrada_sociedade', partner::VARCHAR FROM {{listed_partners}} WHERE pass_no = 1),
texts AS (SELECT cnpj, field, holder ->> field AS raw_value FROM members WHERE json_type(holder, field) = 'VARCHAR')
SELECT cnpj, field, raw_value, count(*) AS occurrences
FROM texts
WHERE replace(raw_value, ' ', '') <> '' AND if(field = 'capital_social',
    NOT regexp_full_match(raw_value, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*'),
    CASE WHEN regexp_matches(raw_value, '^\d{4}-\d\d-\d\d') AND raw_value >= '0001'
    THEN try_cast(left(raw_value, 10) AS DATE) END IS NULL)
GROUP BY ALL
