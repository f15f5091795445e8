SELECT row_number() OVER (ORDER BY min((fonte_id, origem_id))) AS zona_id,
    'Zona ' || distrito AS nome, distrito
FROM customer_records WHERE distrito IS NOT NULL GROUP BY distrito
