-- A profile of each raw text column.
WITH cells AS (
    SELECT 'works' AS table_name, * FROM works UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'work_areas', * FROM (SELECT * EXCLUDE (load_ord) FROM work_areas)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))),
counted AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count, sum(if(cell IS NULL, n, 0))::BIGINT AS null_count,
    count(cell) AS distinct_count, min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length,
    first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value, max(if(cell IS NULL, 0, n)) AS top_count
FROM counted GROUP BY ALL
