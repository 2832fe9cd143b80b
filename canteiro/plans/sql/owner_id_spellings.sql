-- Each spelling of an owner id, cleansed.
SELECT owner_id, digits,
    repeat('0', greatest(14 - length(coalesce(digits, '')), 0)) || coalesce(digits, '') AS padded,
    CASE coalesce(length(digits), 0) WHEN 14 THEN 'company' WHEN 11 THEN 'person' WHEN 0 THEN 'missing' ELSE 'other'
    END AS kind,
    count(*) AS work_rows
FROM (SELECT owner_id, nullif(regexp_replace(owner_id, '[^0-9]', '', 'g'), '') AS digits FROM works)
GROUP BY ALL
