SELECT venda_id, produto_id, cliente_id, data, zona_id, 1 AS fonte_id, count(*) AS quantidade,
    preco AS precounitario
FROM screened_store_items WHERE motivo IS NULL GROUP BY ALL
