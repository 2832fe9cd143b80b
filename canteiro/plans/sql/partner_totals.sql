-- The works behind each partner.
SELECT nome_socio, cnpj_cpf_do_socio, count(DISTINCT p.cnpj) AS companies, count(DISTINCT b.cnpj) AS building_companies,
    count(b.cnpj) AS base_rows, sum(amount) AS area_sum
FROM (SELECT DISTINCT nome_socio, cnpj_cpf_do_socio, cnpj FROM partners) p
LEFT JOIN {{annotated_base}} b ON b.cnpj = p.cnpj
WHERE nome_socio IS NOT NULL AND cnpj_cpf_do_socio IS NOT NULL
GROUP BY ALL
