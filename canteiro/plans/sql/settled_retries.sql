-- How each failed key ends when it is retried through all logged passes.
WITH passes AS (
    SELECT cnpj, pass_no, coalesce(attempt, 10) AS calls, coalesce(verdict, 'erro') AS verdict
    FROM (
        SELECT cnpj, unnest(range(2, (SELECT max(pass_no) + 1 FROM lookup_responses))) AS pass_no
        FROM companies WHERE status_consulta = 'erro')
    LEFT JOIN {{deciding_calls}} d USING (cnpj, pass_no)
    QUALIFY pass_no <= coalesce(min(pass_no) FILTER (d.verdict <> 'erro') OVER (PARTITION BY cnpj), pass_no)),
endings AS (
    SELECT cnpj, max(pass_no) AS pass_no, arg_max(verdict, pass_no) AS verdict, count(*) AS passes, sum(calls) AS calls
    FROM passes GROUP BY cnpj),
new_partners AS {{looked_up_partners}}
SELECT c.cnpj, coalesce(verdict, 'erro') AS status_consulta,
    if(passes IS NULL, c.razao_social, fresh.razao_social) AS razao_social,
    if(verdict = 'ok', (SELECT count(*) FROM new_partners p WHERE p.cnpj = c.cnpj AND p.pass_no = e.pass_no),
        (SELECT count(*) FROM partners p WHERE p.cnpj = c.cnpj)) AS partner_rows,
    coalesce(passes, 0)::INT AS passes, coalesce(calls, 0)::BIGINT AS calls
FROM companies c LEFT JOIN endings e USING (cnpj)
LEFT JOIN {{looked_up_companies}} fresh ON fresh.cnpj = c.cnpj AND fresh.pass_no = e.pass_no
WHERE c.status_consulta = 'erro'
