-- The base table.
SELECT * EXCLUDE (registered, cnpj, amount) FROM {{annotated_base}}
