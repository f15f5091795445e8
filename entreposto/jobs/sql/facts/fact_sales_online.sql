SELECT venda_id, produto_id, cliente_id, data, zona_id, 0 AS fonte_id, count(*) AS quantidade,
    preco AS precounitario
FROM screened_online_items WHERE motivo IS NULL GROUP BY ALL
