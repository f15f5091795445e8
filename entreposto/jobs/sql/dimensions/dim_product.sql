SELECT * FROM catalogue_products
UNION ALL
SELECT produto_id, nome, coalesce(marca, 'Desconhecida'), coalesce(categoria, 'Sem Categoria'),
    coalesce(subcategoria, 'Sem Subcategoria'), preco
FROM dim_product_store ANTI JOIN produtos USING (produto_id)
