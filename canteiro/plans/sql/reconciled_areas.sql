-- Each work's area records against its declared total.
WITH recorded AS (
    SELECT work_id, count(*) AS area_rows, count(*) - count(amount) AS missing_areas,
        last(amount ORDER BY load_ord) AS last_area, sum(amount) AS area_sum
    FROM {{measured_areas}} WHERE work_id IS NOT NULL GROUP BY work_id),
declared AS (
    SELECT work_id, max(total_area::DECIMAL(38, 2)) AS declared_area
    FROM works WHERE regexp_full_match(total_area, '\d{1,12}(\.\d{1,2})?') GROUP BY work_id)
SELECT *,
    CASE sign(area_sum - declared_area) WHEN 0 THEN 'equal' WHEN 1 THEN 'sum_higher' WHEN -1 THEN 'sum_lower'
    ELSE 'unknown' END AS verdict
FROM recorded LEFT JOIN declared USING (work_id)
