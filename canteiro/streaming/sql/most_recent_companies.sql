-- The company table when the most recent lookup wins.
SELECT * EXCLUDE (batch_no, row_no) FROM (FROM companies UNION ALL BY NAME FROM {{typed_incoming_companies}})
QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY data_consulta DESC NULLS LAST, row_no DESC NULLS LAST) = 1
