-- Each spelling of an email, as the warehouse shows it and as customers are matched on it.
SELECT cell,
    lower(regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS folded,
    CASE WHEN folded NOT IN ('', 'nan', 'none', 'n/a') THEN folded END AS shown,
    CASE WHEN shown NOT IN ('sem email', 'desconhecido') THEN shown END AS usable
FROM (
    SELECT email AS cell FROM clientes
    UNION SELECT email FROM vendas_fisicas
    UNION SELECT email FROM clientes_alteracoes
    UNION SELECT email FROM reviews
)
