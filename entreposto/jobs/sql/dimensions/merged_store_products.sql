SELECT produto_id, arg_min(nome, (linha, posicao)) AS nome,
    arg_min(marca, (linha, posicao)) AS marca, arg_min(categoria, (linha, posicao)) AS categoria,
    arg_min(subcategoria, (linha, posicao)) AS subcategoria,
    arg_min(preco, (linha, posicao)) AS preco
FROM list_positions JOIN store_rows USING (linha)
WHERE all_equal AND produto_id IS NOT NULL
GROUP BY ALL
