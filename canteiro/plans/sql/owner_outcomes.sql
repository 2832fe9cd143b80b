-- The outcome of a first lookup of every company that owns a work.
SELECT cnpj, coalesce(verdict, 'erro') AS status_consulta, attempt AS decided_by, http_status
FROM (SELECT DISTINCT cnpj FROM {{dated_works}} WHERE cnpj IS NOT NULL)
LEFT JOIN (FROM {{deciding_calls}} WHERE pass_no = 1) USING (cnpj)
