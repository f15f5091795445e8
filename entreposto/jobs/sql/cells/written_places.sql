-- Each pair of a district and a municipality as typed, with the district that it stands for.
WITH places AS (
    SELECT distrito, concelho FROM clientes
    UNION SELECT distrito, concelho FROM vendas_fisicas
    UNION SELECT distrito, concelho FROM clientes_alteracoes
), guesses AS (
    SELECT [p.distrito, p.concelho] AS cells,
        (SELECT arg_max(g.distrito, g.ordem) FROM geografia g
         WHERE lower(g.distrito)
             = lower(regexp_replace(p.distrito, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
        ) AS by_name,
        (SELECT arg_max(g.distrito, g.ordem) FROM geografia g WHERE g.concelho = p.concelho
        ) AS by_municipality
    FROM places p
)
SELECT cells, coalesce(by_name, by_municipality) AS distrito,
    CASE WHEN by_name IS NOT NULL THEN 'district'
         WHEN by_municipality IS NOT NULL THEN 'municipality'
         ELSE 'none' END AS metodo
FROM guesses
