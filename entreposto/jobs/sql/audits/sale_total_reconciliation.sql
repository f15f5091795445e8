WITH valued AS (
    SELECT data_venda, valor_total, coalesce(sum(produto_preco), 0) AS listed,
        CASE WHEN count(id) = 0 THEN 'no_items'
             WHEN count(produto_preco) < count(id) THEN 'unknown_product'
             WHEN valor_total = listed THEN 'equal'
             WHEN valor_total < listed THEN 'below'
             ELSE 'above' END AS estado
    FROM vendas LEFT JOIN venda_produto USING (venda_id) LEFT JOIN produtos USING (produto_id)
    GROUP BY venda_id, data_venda, valor_total
)
SELECT date_trunc('month', data_venda)::DATE AS mes, estado, count(*) AS vendas,
    sum(valor_total) AS cobrado, sum(listed) AS catalogo
FROM valued GROUP BY ALL
