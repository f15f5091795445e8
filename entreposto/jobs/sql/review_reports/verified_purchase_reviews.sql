WITH purchases AS (
    SELECT DISTINCT e.folded AS email, produto_id, data_venda, venda_id
    FROM vendas JOIN venda_produto USING (venda_id) JOIN clientes c USING (cliente_id)
    JOIN written_emails e ON e.cell = c.email
)
SELECT review_id, venda_id IS NOT NULL AS verificada, venda_id, (data - data_venda)::INTEGER AS dias
FROM staged_reviews r
LEFT JOIN purchases p ON p.email = r.email AND p.produto_id = r.produto_id AND data_venda <= data
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY data_venda DESC, venda_id DESC) = 1
