-- Each change of standing from one successful lookup of a company to the next.
SELECT cnpj, lag(situacao_cadastral) OVER lookups AS old_standing, situacao_cadastral AS new_standing,
    lag(data_consulta) OVER lookups AS last_seen_at, data_consulta AS changed_by
FROM (FROM companies UNION ALL BY NAME FROM {{typed_incoming_companies}})
WHERE status_consulta = 'ok' AND situacao_cadastral IS NOT NULL
WINDOW lookups AS (PARTITION BY cnpj ORDER BY data_consulta NULLS LAST, row_no NULLS FIRST)
QUALIFY old_standing <> new_standing
