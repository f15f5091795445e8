-- Per channel and key, each field from the first record that has it.
SELECT fonte_id, sk AS cliente_id, arg_min(nome, origem_id) AS nome,
    arg_min(email, origem_id) AS email, arg_min(data_nascimento, origem_id) AS data_nascimento,
    max(nif) AS nif, arg_min(genero, origem_id) AS genero, arg_min(distrito, origem_id) AS distrito
FROM (SELECT * FROM resolved_accounts UNION ALL BY NAME SELECT * FROM resolved_buyers)
GROUP BY ALL
