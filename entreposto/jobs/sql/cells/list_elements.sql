-- A row for each element of each well-formed list in the store export.
WITH cells AS (
    UNPIVOT vendas_fisicas
    ON produtos_id, produtos_nome, marca, produto_categoria, produto_subcategoria, produtos_preco
    INTO NAME lista VALUE cell
), lists AS (
    SELECT linha, lista, '[\t-\r\x85\pZ]*' AS gap,
        '(?s:[+-]?\d+(?:\.\d+)?|None|''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")' AS element,
        regexp_extract_all(cell, element) AS written
    FROM cells
    WHERE regexp_full_match(cell, format('{0}\[{0}(?:{1}{0},{0})*(?:{1}{0})?\]{0}', gap, element))
), elements AS (
    SELECT linha, lista, generate_subscripts(written, 1) AS posicao, unnest(written) AS cell
    FROM lists
), texts AS (
    SELECT linha, lista, posicao,
        CASE WHEN cell[1] IN ('''', '"') THEN regexp_replace(cell[2:-2], '(?s)\\(.)', '\1', 'g')
             ELSE nullif(cell, 'None') END AS text,
        regexp_extract(text, '^[\t-\r\x85\pZ]*([+-]?)(\d+)(?:\.(\d\d?)(\d*))?[\t-\r\x85\pZ]*$',
                       ['sign', 'whole', 'cents', 'rest']) AS n
    FROM elements
), numbers AS (
    SELECT *, try_cast(nullif(n.whole, '') || rpad(n.cents, 2, '0') AS HUGEINT) AS cut,
        cut + (rtrim(n.rest, '0') > '5' OR rtrim(n.rest, '0') = '5' AND cut % 2 = 1)::INT AS cents
    FROM texts
)
SELECT linha, lista, posicao::INTEGER AS posicao, text,
    try_cast(n.sign || n.whole AS BIGINT) AS whole,
    try_cast(n.sign || cents // 100 || '.' || lpad((cents % 100)::VARCHAR, 2, '0')
             AS DECIMAL(19, 2)) AS price
FROM numbers
