-- The works of each firm.
SELECT firm,
    (SELECT first(razao_social ORDER BY cnpj) FROM companies WHERE left(cnpj, 8) = firm AND status_consulta = 'ok')
        AS razao_social,
    count(DISTINCT cnpj) AS establishments, count(*) AS base_rows, count(DISTINCT work_id) AS works,
    count(DISTINCT uf) AS states, min(registered) AS first_registered, max(registered) AS last_registered,
    sum(amount) AS area_sum
FROM (SELECT *, left(cnpj, 8) AS firm FROM {{annotated_base}} WHERE cnpj IS NOT NULL)
GROUP BY firm
