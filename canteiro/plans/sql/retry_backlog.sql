-- Failed keys in the order to retry them.
SELECT cnpj, date_diff('day', data_consulta::DATE, DATE '2026-02-01')::INT AS days_waiting,
    count(registered) AS base_rows,
    row_number() OVER (ORDER BY count(registered) DESC, data_consulta, cnpj) AS priority
FROM companies LEFT JOIN {{kept_works}} USING (cnpj)
WHERE status_consulta = 'erro'
GROUP BY cnpj, data_consulta
