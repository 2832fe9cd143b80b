-- Registrations per state and month.
WITH months AS (
    SELECT uf, date_trunc('month', registered)::DATE AS month, count(*) AS base_rows, sum(amount) AS area_sum
    FROM {{annotated_base}} GROUP BY ALL)
SELECT m.*, sum(e.base_rows)::BIGINT AS running_rows,
    sum(if(date_diff('month', e.month, m.month) < 12, e.base_rows, 0))::BIGINT AS trailing_year_rows,
    sum(if(date_diff('month', e.month, m.month) = 12, e.base_rows, 0))::BIGINT AS year_before_rows
FROM months m JOIN months e ON e.uf IS NOT DISTINCT FROM m.uf AND e.month <= m.month
GROUP BY ALL
