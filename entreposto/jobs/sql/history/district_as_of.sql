SELECT venda_id, v.cliente_id, data_venda, coalesce(past.distrito, now.distrito) AS distrito,
    now.distrito AS distrito_atual
FROM vendas v
LEFT JOIN customer_scd4 now ON now.cliente_id = v.cliente_id AND now.atual
LEFT JOIN customer_scd4 past ON past.cliente_id = v.cliente_id
    AND past.data_inicio <= data_venda AND data_venda < past.data_fim
