-- Each batch's distinct partner rows in the stored layout.
SELECT DISTINCT * REPLACE (
    CASE WHEN regexp_matches(data_entrada_sociedade, '^\d{4}-\d\d-\d\d') AND data_entrada_sociedade >= '0001'
    THEN try_cast(left(data_entrada_sociedade, 10) AS DATE) END AS data_entrada_sociedade)
FROM incoming_partners
