-- The counts of a run of all stages on the previous raw load.
WITH decided AS {{deciding_calls}}, found AS {{looked_up_partners}},
enriched AS (
    SELECT cnpj, coalesce(verdict, 'erro') AS status
    FROM {{new_company_keys}} LEFT JOIN (FROM decided WHERE pass_no = 1) USING (cnpj)),
retried AS (
    SELECT cnpj, coalesce(verdict, 'erro') AS status
    FROM (
        SELECT cnpj FROM companies WHERE status_consulta = 'erro'
        UNION ALL SELECT cnpj FROM enriched WHERE status = 'erro')
    LEFT JOIN (FROM decided WHERE pass_no = 2) USING (cnpj)),
final_partners AS (
    SELECT cnpj FROM partners WHERE cnpj NOT IN (SELECT cnpj FROM retried WHERE status = 'ok')
    UNION ALL SELECT cnpj FROM found SEMI JOIN enriched USING (cnpj) WHERE pass_no = 1
    UNION ALL SELECT cnpj FROM found SEMI JOIN retried USING (cnpj) WHERE pass_no = 2)
SELECT * FROM (VALUES
    ('tables_loaded', 0),
    ('base_rows', (SELECT count(*) FROM {{kept_works}})),
    ('new_keys', (SELECT count(*) FROM enriched)),
    ('new_ok', (SELECT count(*) FROM enriched WHERE status = 'ok')),
    ('new_not_found', (SELECT count(*) FROM enriched WHERE status = 'nao_encontrado')),
    ('new_failed', (SELECT count(*) FROM enriched WHERE status = 'erro')),
    ('retried_keys', (SELECT count(*) FROM retried)),
    ('retried_ok', (SELECT count(*) FROM retried WHERE status = 'ok')),
    ('retried_not_found', (SELECT count(*) FROM retried WHERE status = 'nao_encontrado')),
    ('retried_failed', (SELECT count(*) FROM retried WHERE status = 'erro')),
    ('company_rows', (SELECT count(*) FROM companies) + (SELECT count(*) FROM enriched)),
    ('partner_rows', (SELECT count(*) FROM final_partners))) counts(metric, total)
