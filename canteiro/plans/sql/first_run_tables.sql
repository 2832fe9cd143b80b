-- The companies of a backfill beside their partners.
SELECT k.cnpj, coalesce(status_consulta, 'erro') AS status_consulta, razao_social, p.cnpj IS NOT NULL AS has_partner,
    p.* EXCLUDE (cnpj)
FROM (SELECT DISTINCT cnpj FROM {{kept_works}} WHERE cnpj IS NOT NULL) k
LEFT JOIN {{flattened_companies}} c ON c.cnpj = k.cnpj
LEFT JOIN {{flattened_partners}} p ON p.cnpj = k.cnpj
