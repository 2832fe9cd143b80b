-- Work ids with more than one row.
SELECT work_id, count(*) AS work_rows, count(DISTINCT w) AS versions,
    count(DISTINCT nullif(regexp_replace(owner_id, '[^0-9]', '', 'g'), '')) AS owners,
    count(*) FILTER (year(registered) >= 2020) AS base_rows
FROM {{dated_works}} w
WHERE work_id IS NOT NULL
GROUP BY work_id HAVING count(*) > 1
