-- Each tax number and rating that is a plain decimal, with its integer part.
SELECT cell, try_cast(regexp_extract(cell, '[+-]?\d+') AS BIGINT) AS number
FROM (
    SELECT nif AS cell FROM clientes
    UNION SELECT nif FROM vendas_fisicas
    UNION SELECT nif FROM clientes_alteracoes
    UNION SELECT rating FROM reviews
)
WHERE regexp_full_match(cell, '[\t-\r\x85\pZ]*[+-]?\d+(\.\d+)?[\t-\r\x85\pZ]*')
