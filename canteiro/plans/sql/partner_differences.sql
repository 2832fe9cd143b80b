-- Stored partners against fresh lookups.
WITH compared AS (
    SELECT cnpj FROM companies JOIN {{flattened_companies}} USING (cnpj, status_consulta) WHERE status_consulta = 'ok'),
roles AS (
    SELECT cnpj, nome_socio, cnpj_cpf_do_socio,
        list_sort(list(DISTINCT coalesce('=' || qualificacao_socio, '')) FILTER (NOT is_new)) AS old_roles,
        list_sort(list(DISTINCT coalesce('=' || qualificacao_socio, '')) FILTER (is_new)) AS new_roles
    FROM (SELECT *, false AS is_new FROM partners UNION ALL SELECT *, true FROM {{flattened_partners}})
    SEMI JOIN compared USING (cnpj)
    WHERE nome_socio IS NOT NULL OR cnpj_cpf_do_socio IS NOT NULL
    GROUP BY ALL)
SELECT cnpj, nome_socio, cnpj_cpf_do_socio,
    CASE WHEN old_roles IS NULL THEN 'joined' WHEN new_roles IS NULL THEN 'left' ELSE 'role_changed' END AS change
FROM roles WHERE old_roles IS DISTINCT FROM new_roles
