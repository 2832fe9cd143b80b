-- Owners in the base that have no company row.
SELECT cnpj, count(*) AS work_rows
FROM {{kept_works}} w ANTI JOIN companies USING (cnpj)
WHERE cnpj IS NOT NULL
GROUP BY cnpj
