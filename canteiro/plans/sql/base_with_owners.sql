-- The base rows beside their owners.
SELECT b.* EXCLUDE (registered, cnpj, amount), b.cnpj, status_consulta, razao_social, porte, situacao_cadastral,
    capital_social, c.uf AS company_uf, (SELECT count(*) FROM partners p WHERE p.cnpj = b.cnpj) AS partner_rows
FROM {{annotated_base}} b LEFT JOIN companies c ON c.cnpj = b.cnpj
