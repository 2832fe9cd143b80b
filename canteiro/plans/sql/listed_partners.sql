-- Every object in the partner array of a successful lookup.
SELECT * FROM (
    SELECT pass_no, cnpj, unnest(json_extract(if(verdict = 'ok', body, NULL), '$.qsa[*]')) AS partner
    FROM {{deciding_calls}})
WHERE json_type(partner) = 'OBJECT'
