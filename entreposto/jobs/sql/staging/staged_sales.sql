SELECT 0 AS fonte_id, id AS origem_id, 1 AS posicao, venda_id, data_venda AS data,
    coalesce(a.distrito, 'Desconhecido') AS distrito, produto_id,
    produto_preco::DECIMAL(19, 2) AS preco
FROM venda_produto JOIN vendas v USING (venda_id) JOIN produtos USING (produto_id)
LEFT JOIN customer_records a ON a.fonte_id = 0 AND a.origem_id = v.cliente_id
UNION ALL
SELECT 1, linha, posicao, vendas_id, data, coalesce(distrito, 'Desconhecido'), produto_id, preco
FROM store_sale_items JOIN store_rows USING (linha)
WHERE vendas_id IS NOT NULL AND data IS NOT NULL AND produto_id IS NOT NULL AND preco IS NOT NULL
