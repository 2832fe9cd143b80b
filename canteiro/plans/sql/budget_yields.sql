-- Every lookup resolved under every budget.
SELECT pass_no, budget, count(*) FILTER (outcome = 'ok') AS succeeded,
    count(*) FILTER (outcome = 'nao_encontrado') AS not_found, count(*) FILTER (outcome = 'erro') AS refused,
    count(*) FILTER (outcome IS NULL) AS exhausted, sum(coalesce(decided_by, budget))::BIGINT AS calls
FROM (
    SELECT cnpj, pass_no, budget,
        min(attempt) FILTER (verdict <> 'retry' AND attempt BETWEEN 1 AND budget) AS decided_by,
        arg_min(verdict, attempt) FILTER (verdict <> 'retry' AND attempt BETWEEN 1 AND budget) AS outcome
    FROM (SELECT cnpj, pass_no, attempt, verdict, unnest(range(1, 11))::INT AS budget FROM {{judged_calls}})
    GROUP BY ALL)
GROUP BY ALL
