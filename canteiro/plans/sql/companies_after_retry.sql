-- The company table after failed keys are retried, with partner counts.
WITH failed AS (SELECT cnpj FROM companies WHERE status_consulta = 'erro'),
decided AS (SELECT * EXCLUDE (pass_no) FROM {{looked_up_companies}} SEMI JOIN failed USING (cnpj) WHERE pass_no = 2),
succeeded AS (SELECT cnpj FROM decided WHERE status_consulta = 'ok'),
all_companies AS (
    FROM companies ANTI JOIN failed USING (cnpj) UNION ALL BY NAME FROM decided UNION ALL BY NAME
    SELECT cnpj, 0::DOUBLE AS capital_social, TIMESTAMP '2026-02-01' AS data_consulta, 'erro' AS status_consulta
    FROM failed ANTI JOIN decided USING (cnpj)),
all_partners AS (
    SELECT cnpj FROM partners ANTI JOIN succeeded USING (cnpj) UNION ALL
    SELECT cnpj FROM {{looked_up_partners}} SEMI JOIN succeeded USING (cnpj) WHERE pass_no = 2)
SELECT *, (SELECT count(*) FROM all_partners p WHERE p.cnpj = c.cnpj) AS partner_rows FROM all_companies c
