SELECT fonte_id, origem_id, nome, email, data_nascimento, nif, genero, distrito
FROM customer_records
