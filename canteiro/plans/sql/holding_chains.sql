-- Direct and indirect holders, found breadth first.
WITH RECURSIVE holdings AS (
    SELECT DISTINCT cnpj, cnpj_cpf_do_socio AS holder
    FROM partners WHERE regexp_full_match(cnpj_cpf_do_socio, '\d{14}') AND cnpj_cpf_do_socio <> cnpj),
levels(cnpj, depth, frontier, seen) AS (
    SELECT DISTINCT cnpj, 0, [cnpj], [cnpj] FROM holdings
    UNION ALL
    SELECT l.cnpj, depth + 1, list(DISTINCT holder), seen || list(DISTINCT holder)
    FROM (SELECT *, unnest(frontier) AS held FROM levels) l JOIN holdings h ON h.cnpj = l.held
    WHERE NOT list_contains(seen, holder)
    GROUP BY l.cnpj, depth, seen)
SELECT cnpj, holder, depth, holder NOT IN (SELECT cnpj FROM holdings) AS is_ultimate
FROM (SELECT cnpj, unnest(frontier) AS holder, depth FROM levels WHERE depth > 0)
