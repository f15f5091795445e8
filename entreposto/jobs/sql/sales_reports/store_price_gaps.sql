SELECT produto_id, produto_preco::DECIMAL(19, 2) AS preco_catalogo, count(*) AS unidades,
    min(preco) AS preco_minimo, list(preco ORDER BY preco)[(count(*) + 1) // 2] AS preco_mediano,
    max(preco) AS preco_maximo, count(*) FILTER (preco < produto_preco) AS abaixo,
    sum(preco - produto_preco) AS diferenca
FROM store_sale_items JOIN produtos USING (produto_id)
WHERE preco > 0 GROUP BY produto_id, produto_preco
