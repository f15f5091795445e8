-- Online accounts and the buyers of store rows, cleaned, with the values that identify them.
WITH records AS (
    SELECT 0 AS fonte_id, cliente_id AS origem_id, cliente_id AS cliente_id_origem,
        CASE WHEN nome NOT IN ('', 'nan', 'none', 'n/a') THEN nome END AS nome,
        data_nascimento,
        CASE WHEN genero NOT IN ('', 'nan', 'none', 'n/a') THEN genero END AS genero,
        nif, email, distrito, concelho
    FROM clientes
    UNION ALL
    SELECT 1, linha, cliente_id,
        nullif(regexp_replace(concat(primeiro_nome, ' ', ultimo_nome),
                              '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
        CASE WHEN regexp_full_match(data_nascimento, '\d\d?-\d\d?-\d{4}')
                  AND data_nascimento NOT LIKE '%0000'
             THEN try_strptime(data_nascimento, '%d-%m-%Y')::DATE END,
        CASE WHEN genero NOT IN ('', 'nan') THEN genero END,
        nif, email, distrito, concelho
    FROM vendas_fisicas
)
SELECT fonte_id, origem_id, cliente_id_origem, left(nome, 45) AS nome, e.shown AS email,
    data_nascimento, coalesce(n.number, 0) AS nif, genero, p.distrito, p.metodo,
    CASE WHEN n.number > 0 THEN n.number END AS nif_key, e.usable AS email_key
FROM records r
JOIN written_places p ON p.cells = [r.distrito, r.concelho]
LEFT JOIN written_integers n ON n.cell = r.nif
LEFT JOIN written_emails e ON e.cell = r.email
