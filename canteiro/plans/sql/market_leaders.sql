-- The ten owners with the most works in each state and year.
WITH owners AS (
    SELECT uf, year(registered)::INT AS year, cnpj, count(DISTINCT work_id) AS works
    FROM {{kept_works}} WHERE cnpj IS NOT NULL AND work_id IS NOT NULL GROUP BY ALL)
SELECT o.uf, year, row_number() OVER (PARTITION BY o.uf, year ORDER BY works DESC, cnpj)::INT AS place,
    cnpj, razao_social, works, works / sum(works) OVER (PARTITION BY o.uf, year) AS share
FROM owners o LEFT JOIN companies USING (cnpj)
QUALIFY place <= 10
