SELECT linha, posicao, produto_id, preco
FROM list_positions JOIN store_rows USING (linha)
WHERE ids = prices AND posicao <= greatest(ids, 1)
