-- What became of the works of each state.
SELECT uf, fate, count(*) AS work_rows, count(*) / sum(count(*)) OVER (PARTITION BY uf) AS share
FROM (
    SELECT w.uf,
        CASE WHEN registered IS NULL THEN 'bad_date'
            WHEN year(registered) < 2020 THEN 'before_cutoff'
            WHEN NOT regexp_matches(coalesce(owner_id, ''), '[0-9]') THEN 'no_owner'
            WHEN cnpj IS NULL THEN 'not_company'
            WHEN status_consulta IS NULL THEN 'not_looked_up'
            WHEN status_consulta = 'ok' THEN 'enriched'
            WHEN status_consulta = 'nao_encontrado' THEN 'not_found'
            ELSE 'lookup_failed' END AS fate
    FROM {{dated_works}} w LEFT JOIN companies USING (cnpj))
GROUP BY uf, fate
