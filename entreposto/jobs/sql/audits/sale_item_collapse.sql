SELECT venda_id, data_venda AS data, arg_min(produto_id, id) AS produto_id, count(*) AS quantidade,
    first(produto_preco ORDER BY id)::DECIMAL(19, 2) AS precounitario,
    CASE WHEN count(produto_preco) = count(*)
         THEN quantidade * precounitario - sum(produto_preco) END::DECIMAL(38, 2) AS desvio
FROM vendas JOIN venda_produto USING (venda_id) LEFT JOIN produtos USING (produto_id)
GROUP BY venda_id, data_venda
