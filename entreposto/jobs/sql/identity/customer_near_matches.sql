WITH people AS (
    SELECT c.cliente_id, c.data_nascimento, c.concelho, r.nif_key, r.email_key,
        lower(regexp_replace(c.nome, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS name
    FROM clientes c JOIN customer_records r ON r.fonte_id = 0 AND r.origem_id = c.cliente_id
    WHERE c.concelho <> '' AND length(name) >= 5
), pairs AS (
    -- levenshtein counts bytes, so each pair is spelt again with one byte for each character.
    SELECT a.cliente_id AS cliente_a, b.cliente_id AS cliente_b,
        list_sort(list_distinct(regexp_extract_all(a.name || b.name, '(?s).'))) AS letters,
        array_to_string(letters, '') AS wide,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, len(letters) + 1)], '') AS narrow,
        levenshtein(translate(a.name, wide, narrow), translate(b.name, wide, narrow)) AS edits
    FROM people a JOIN people b USING (data_nascimento, concelho)
    WHERE a.cliente_id < b.cliente_id
        AND (a.nif_key = b.nif_key OR a.email_key = b.email_key) IS NOT TRUE
)
SELECT cliente_a, cliente_b, edits::INTEGER AS distancia FROM pairs WHERE edits <= 2
