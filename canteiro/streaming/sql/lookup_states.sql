-- How every lookup stands once all answers are in.
SELECT cnpj, pass_no, coalesce(verdict, if(attempts_seen = if(pass_no = 1, 3, 10), 'erro', 'pending')) AS outcome,
    attempt AS decided_by, responded_at AS decided_at, attempts_seen
FROM (
    SELECT cnpj, pass_no,
        count(DISTINCT attempt) FILTER (attempt BETWEEN 1 AND if(pass_no = 1, 3, 10))::INT AS attempts_seen
    FROM lookup_responses GROUP BY cnpj, pass_no)
LEFT JOIN {{deciding_calls}} USING (cnpj, pass_no)
