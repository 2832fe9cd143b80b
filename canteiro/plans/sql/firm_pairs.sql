-- Pairs of firms with people in common.
WITH seats AS (
    SELECT *, count(*) OVER (PARTITION BY firm) AS people
    FROM (
        SELECT DISTINCT left(cnpj, 8) AS firm, nome_socio, cnpj_cpf_do_socio
        FROM partners WHERE nome_socio IS NOT NULL AND contains(cnpj_cpf_do_socio, '*')))
SELECT a.firm AS firm_a, b.firm AS firm_b, count(*) AS shared, count(*) / (a.people + b.people - count(*)) AS overlap
FROM seats a JOIN seats b USING (nome_socio, cnpj_cpf_do_socio)
WHERE a.firm < b.firm
GROUP BY a.firm, b.firm, a.people, b.people
