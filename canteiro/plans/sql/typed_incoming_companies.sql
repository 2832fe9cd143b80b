-- The incoming company rows in the stored layout, after their batch and row numbers.
SELECT batch_no, row_no, cnpj, razao_social, nome_fantasia,
    CASE WHEN regexp_full_match(capital_social, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*')
    THEN (capital_social)::DOUBLE ELSE 0 END AS capital_social,
    logradouro, numero, bairro, municipio, uf, cep, situacao_cadastral, tipo_estabelecimento, porte, natureza_juridica,
    email, telefone_1, NULL::VARCHAR AS telefone_2,
    CASE WHEN regexp_matches(data_abertura, '^\d{4}-\d\d-\d\d') AND data_abertura >= '0001'
    THEN try_cast(left(data_abertura, 10) AS DATE) END AS data_abertura,
    CASE WHEN regexp_full_match(data_consulta, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND data_consulta >= '0001'
    THEN try_cast(data_consulta AS TIMESTAMP) END AS data_consulta,
    status_consulta
FROM incoming_companies
