-- The company row of a first lookup of every logged key.
WITH decided AS (SELECT * EXCLUDE (pass_no) FROM {{looked_up_companies}} WHERE pass_no = 1)
FROM decided
UNION ALL BY NAME
SELECT DISTINCT cnpj, 0::DOUBLE AS capital_social, TIMESTAMP '2026-02-01' AS data_consulta, 'erro' AS status_consulta
FROM lookup_responses ANTI JOIN decided USING (cnpj)
