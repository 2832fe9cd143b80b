-- Keys without their counterpart.
SELECT kind, key_value, count(*) AS row_count
FROM (
    SELECT 'area_without_work' AS kind, work_id AS key_value FROM work_areas ANTI JOIN works USING (work_id)
    UNION ALL SELECT 'work_without_area', work_id FROM works ANTI JOIN work_areas USING (work_id)
    UNION ALL SELECT 'partner_without_company', cnpj FROM partners ANTI JOIN companies USING (cnpj)
    UNION ALL SELECT 'partner_of_failed_company', cnpj FROM partners JOIN companies USING (cnpj)
        WHERE status_consulta <> 'ok'
    UNION ALL SELECT 'company_without_work', cnpj FROM companies ANTI JOIN {{dated_works}} USING (cnpj))
WHERE key_value IS NOT NULL
GROUP BY ALL
