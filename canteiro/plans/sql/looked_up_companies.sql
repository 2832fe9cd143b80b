-- The company row that each decided lookup gives.
SELECT pass_no, cnpj, payload ->> 'razao_social' AS razao_social, payload ->> 'nome_fantasia' AS nome_fantasia,
    CASE WHEN regexp_full_match(capital, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*')
    THEN (capital)::DOUBLE ELSE 0 END AS capital_social,
    payload ->> 'logradouro' AS logradouro, payload ->> 'numero' AS numero, payload ->> 'bairro' AS bairro,
    payload ->> 'municipio' AS municipio, payload ->> 'uf' AS uf,
    nullif(regexp_replace(payload ->> 'cep', '[^0-9]', '', 'g'), '') AS cep,
    payload ->> 'descricao_situacao_cadastral' AS situacao_cadastral,
    payload ->> 'descricao_identificador_matriz_filial' AS tipo_estabelecimento,
    payload ->> 'porte' AS porte, payload ->> 'natureza_juridica' AS natureza_juridica, payload ->> 'email' AS email,
    nullif(regexp_replace(payload ->> 'ddd_telefone_1', '[^0-9]', '', 'g'), '') AS telefone_1,
    nullif(regexp_replace(payload ->> 'ddd_telefone_2', '[^0-9]', '', 'g'), '') AS telefone_2,
    CASE WHEN regexp_matches(opened, '^\d{4}-\d\d-\d\d') AND opened >= '0001'
    THEN try_cast(left(opened, 10) AS DATE) END AS data_abertura,
    TIMESTAMP '2026-02-01' AS data_consulta, verdict AS status_consulta
FROM (
    SELECT *, if(verdict = 'ok', body, NULL) AS payload,
        payload ->> 'capital_social' AS capital, payload ->> 'data_inicio_atividade' AS opened
    FROM {{deciding_calls}})
