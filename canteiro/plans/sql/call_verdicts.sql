-- The verdict on each call.
SELECT cnpj, pass_no, attempt, http_status, verdict FROM {{judged_calls}}
