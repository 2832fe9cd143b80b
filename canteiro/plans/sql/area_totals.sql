-- Totals over every combination of state, purpose and company size.
SELECT grouping(b.uf, purpose, porte)::INT AS level, b.uf, purpose, porte,
    count(*) AS base_rows, count(DISTINCT cnpj) AS owners, sum(amount) AS area_sum
FROM {{annotated_base}} b LEFT JOIN companies USING (cnpj)
GROUP BY CUBE (b.uf, purpose, porte) HAVING count(*) > 0
