-- Every works row with its registration day and its owner's company key, each null if there is none.
SELECT *,
    CASE WHEN regexp_full_match(registered_on,
            '(?s)[[:space:]]*(\d{4}-\d{1,2}-\d{1,2}|\d{4}/\d{1,2}/\d{1,2})([[:space:]]*|[ T]\d{1,2}:\d{2}.*)')
        AND regexp_extract(registered_on, '\d{4}') <> '0000'
    THEN try_cast(replace(regexp_extract(registered_on, '\d+.\d+.\d+'), '/', '-') AS DATE) END AS registered,
    CASE WHEN length(regexp_replace(owner_id, '[^0-9]', '', 'g')) = 14
    THEN regexp_replace(owner_id, '[^0-9]', '', 'g') END AS cnpj
FROM works
