-- Every area record with its area as an exact amount, null if it is none.
SELECT *, CASE WHEN regexp_full_match(area, '\d{1,12}(\.\d{1,2})?') THEN area::DECIMAL(38, 2) END AS amount
FROM work_areas
