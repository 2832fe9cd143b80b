-- The call that decides each lookup within its budget: 3 attempts in the first pass, 10 in the others.
SELECT * FROM {{judged_calls}}
WHERE verdict <> 'retry' AND attempt BETWEEN 1 AND if(pass_no = 1, 3, 10)
QUALIFY attempt = min(attempt) OVER (PARTITION BY cnpj, pass_no)
