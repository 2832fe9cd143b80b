-- The stored and incoming partner rows that no later success of their company removes.
SELECT * EXCLUDE (batch_no) FROM (FROM partners UNION ALL BY NAME FROM {{typed_incoming_partners}}) p
WHERE NOT EXISTS (
    FROM incoming_companies c
    WHERE c.cnpj = p.cnpj AND c.status_consulta = 'ok' AND (p.batch_no IS NULL OR c.batch_no > p.batch_no))
