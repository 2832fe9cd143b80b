-- The distinct partner rows that each successful lookup gives.
SELECT DISTINCT pass_no, cnpj, partner ->> 'nome_socio' AS nome_socio,
    partner ->> 'cnpj_cpf_do_socio' AS cnpj_cpf_do_socio, partner ->> 'qualificacao_socio' AS qualificacao_socio,
    CASE WHEN regexp_matches(joined, '^\d{4}-\d\d-\d\d') AND joined >= '0001'
    THEN try_cast(left(joined, 10) AS DATE) END AS data_entrada_sociedade,
    partner ->> 'faixa_etaria' AS faixa_etaria
FROM (SELECT *, partner ->> 'data_entrada_sociedade' AS joined FROM {{listed_partners}})
