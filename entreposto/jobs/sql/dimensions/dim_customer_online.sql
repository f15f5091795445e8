SELECT cliente_id, nome, coalesce(email, 'n/a') AS email, data_nascimento, nif,
    coalesce(genero, 'Desconhecido') AS genero, coalesce(distrito, 'Desconhecido') AS distrito
FROM merged_customers WHERE fonte_id = 0 AND nome IS NOT NULL
