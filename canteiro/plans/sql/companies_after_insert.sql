-- The company table when the stored row, or else the first incoming one, wins.
SELECT * EXCLUDE (batch_no, row_no) FROM (FROM companies UNION ALL BY NAME FROM {{typed_incoming_companies}})
QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY batch_no NULLS FIRST, row_no) = 1
