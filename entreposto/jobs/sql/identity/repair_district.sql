SELECT fonte_id, origem_id,
    CASE WHEN fonte_id = 0 THEN coalesce(distrito, 'Desconhecido') ELSE distrito END AS distrito,
    metodo
FROM customer_records
