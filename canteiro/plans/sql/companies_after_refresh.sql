-- The company table after aged rows are refreshed, with partner counts.
WITH fresh AS (
    SELECT * FROM {{flattened_companies}}
    WHERE status_consulta = 'ok' AND cnpj IN (SELECT cnpj FROM companies WHERE data_consulta < TIMESTAMP '2025-07-01')),
all_partners AS (
    FROM partners ANTI JOIN fresh USING (cnpj) UNION ALL FROM {{flattened_partners}} SEMI JOIN fresh USING (cnpj))
SELECT *, (SELECT count(*) FROM all_partners p WHERE p.cnpj = c.cnpj) AS partner_rows
FROM (FROM companies ANTI JOIN fresh USING (cnpj) UNION ALL FROM fresh) c
