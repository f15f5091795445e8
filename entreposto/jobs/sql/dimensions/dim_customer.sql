SELECT * FROM dim_customer_online
UNION ALL
SELECT cliente_id, nome, coalesce(email, 'n/a'), data_nascimento, nif, genero, distrito
FROM dim_customer_store ANTI JOIN dim_customer_online USING (cliente_id)
WHERE acao = 'keep'
