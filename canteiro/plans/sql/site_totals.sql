-- The stages of each site.
SELECT root_id, count(*) AS stages, max(hops) AS longest_chain,
    min(registered) AS first_registered, max(registered) AS last_registered, sum(declared) AS declared_area
FROM {{work_roots}} JOIN (
    SELECT work_id, min(registered) AS registered,
        max(CASE WHEN regexp_full_match(total_area, '\d{1,12}(\.\d{1,2})?') THEN total_area::DECIMAL(38, 2) END)
            AS declared
    FROM {{dated_works}} GROUP BY work_id) USING (work_id)
GROUP BY root_id
