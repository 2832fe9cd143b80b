-- Each work paired with all partners of its owner, and counted.
SELECT work_id, cnpj, registered,
    count(*) FILTER (joined <= registered) AS joined_before, count(*) FILTER (joined > registered) AS joined_after,
    count(nome_socio) - count(joined) AS undated,
    first(nome_socio ORDER BY joined DESC, nome_socio) FILTER (joined <= registered) AS newest_partner,
    max(joined) FILTER (joined <= registered) AS newest_joined
FROM (SELECT DISTINCT work_id, cnpj, registered FROM {{kept_works}} WHERE work_id IS NOT NULL AND cnpj IS NOT NULL)
LEFT JOIN (
    SELECT cnpj, nome_socio, cnpj_cpf_do_socio, min(data_entrada_sociedade) AS joined
    FROM partners WHERE nome_socio IS NOT NULL GROUP BY ALL) USING (cnpj)
GROUP BY ALL
