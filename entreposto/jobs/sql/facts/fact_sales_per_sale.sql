SELECT venda_id, produto_id, cliente_id, data, zona_id, 0 AS fonte_id,
    count(*) OVER (PARTITION BY venda_id) AS quantidade, preco AS precounitario
FROM screened_online_items
QUALIFY id = min(id) OVER (PARTITION BY venda_id) AND motivo IS NULL
