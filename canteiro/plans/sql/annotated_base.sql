-- The base rows with their registration day, company key and area amount.
WITH last_areas AS (
    SELECT * FROM {{measured_areas}} WHERE load_ord IN (SELECT max(load_ord) FROM work_areas GROUP BY work_id))
SELECT w.*, category, purpose, material, area_kind, area, amount
FROM {{kept_works}} w LEFT JOIN last_areas USING (work_id)
