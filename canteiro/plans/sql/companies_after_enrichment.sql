-- The company table after new owners are enriched, with partner counts.
WITH new_keys AS {{new_company_keys}},
answered AS (FROM {{flattened_companies}} SEMI JOIN new_keys USING (cnpj)),
all_companies AS (
    FROM companies UNION ALL BY NAME FROM answered UNION ALL BY NAME
    SELECT cnpj, 0::DOUBLE AS capital_social, TIMESTAMP '2026-02-01' AS data_consulta, 'erro' AS status_consulta
    FROM new_keys ANTI JOIN answered USING (cnpj)),
all_partners AS (FROM partners UNION ALL FROM {{flattened_partners}} SEMI JOIN new_keys USING (cnpj))
SELECT *, (SELECT count(*) FROM all_partners p WHERE p.cnpj = c.cnpj) AS partner_rows FROM all_companies c
