-- The partner table with every batch appended.
FROM partners UNION ALL BY NAME SELECT * EXCLUDE (batch_no) FROM {{typed_incoming_partners}}
