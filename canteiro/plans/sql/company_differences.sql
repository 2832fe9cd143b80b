-- Stored companies against fresh lookups.
SELECT cnpj, array_to_string(changed, ',') AS changed_fields, len(changed)::INT AS changed_count,
    * EXCLUDE (cnpj, changed)
FROM (
    SELECT cnpj, list_filter([
        if(o.razao_social IS DISTINCT FROM n.razao_social, 'razao_social', NULL),
        if(o.nome_fantasia IS DISTINCT FROM n.nome_fantasia, 'nome_fantasia', NULL),
        if(o.capital_social IS DISTINCT FROM n.capital_social, 'capital_social', NULL),
        if(o.logradouro IS DISTINCT FROM n.logradouro, 'logradouro', NULL),
        if(o.numero IS DISTINCT FROM n.numero, 'numero', NULL),
        if(o.bairro IS DISTINCT FROM n.bairro, 'bairro', NULL),
        if(o.municipio IS DISTINCT FROM n.municipio, 'municipio', NULL),
        if(o.uf IS DISTINCT FROM n.uf, 'uf', NULL),
        if(o.cep IS DISTINCT FROM n.cep, 'cep', NULL),
        if(o.situacao_cadastral IS DISTINCT FROM n.situacao_cadastral, 'situacao_cadastral', NULL),
        if(o.tipo_estabelecimento IS DISTINCT FROM n.tipo_estabelecimento, 'tipo_estabelecimento', NULL),
        if(o.porte IS DISTINCT FROM n.porte, 'porte', NULL),
        if(o.natureza_juridica IS DISTINCT FROM n.natureza_juridica, 'natureza_juridica', NULL),
        if(o.email IS DISTINCT FROM n.email, 'email', NULL),
        if(o.telefone_1 IS DISTINCT FROM n.telefone_1, 'telefone_1', NULL),
        if(o.telefone_2 IS DISTINCT FROM n.telefone_2, 'telefone_2', NULL),
        if(o.data_abertura IS DISTINCT FROM n.data_abertura, 'data_abertura', NULL)
        ], lambda field: field IS NOT NULL) AS changed,
        o.situacao_cadastral AS old_standing, n.situacao_cadastral AS new_standing,
        o.capital_social AS old_capital, n.capital_social AS new_capital
    FROM companies o JOIN {{flattened_companies}} n USING (cnpj, status_consulta)
    WHERE status_consulta = 'ok')
WHERE len(changed) > 0
