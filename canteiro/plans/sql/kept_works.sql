-- The dated works that reach the base table.
SELECT * FROM {{dated_works}} WHERE year(registered) >= 2020
