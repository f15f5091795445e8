SELECT 'vendas' AS tabela, venda_id::VARCHAR AS chave, 'unknown_customer' AS regra
FROM vendas ANTI JOIN clientes USING (cliente_id)
UNION ALL SELECT 'vendas', venda_id::VARCHAR, 'no_items'
FROM vendas ANTI JOIN venda_produto USING (venda_id)
UNION ALL SELECT 'venda_produto', id::VARCHAR, 'unknown_sale'
FROM venda_produto ANTI JOIN vendas USING (venda_id)
UNION ALL SELECT 'venda_produto', id::VARCHAR, 'unknown_product'
FROM venda_produto ANTI JOIN produtos USING (produto_id)
UNION ALL SELECT 'reviews', review_id, 'unknown_product'
FROM reviews ANTI JOIN produtos ON produto_id = id_produto
UNION ALL SELECT 'vendas_fisicas', linha::VARCHAR, 'null_key'
FROM vendas_fisicas WHERE vendas_id IS NULL OR cliente_id IS NULL
UNION ALL SELECT 'vendas_fisicas', linha::VARCHAR, 'repeated_key'
FROM vendas_fisicas WHERE vendas_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY vendas_id) > 1
UNION ALL SELECT 'clientes', cliente_id::VARCHAR, 'too_long'
FROM clientes WHERE length(nome) > 45 OR length(email) > 45 OR length(genero) > 15
UNION ALL SELECT 'produtos', produto_id::VARCHAR, 'too_long'
FROM produtos
WHERE length(produto_nome) > 45 OR length(marca) > 45
    OR length(produto_categoria) > 45 OR length(produto_subcategoria) > 45
