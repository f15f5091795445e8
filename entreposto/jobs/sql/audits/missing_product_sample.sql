SELECT row_number() OVER (ORDER BY min(id))::INTEGER AS posicao, produto_id, count(*) AS itens,
    count(DISTINCT venda_id) AS vendas, sum(count(*)) OVER ()::BIGINT AS total_em_falta
FROM venda_produto SEMI JOIN vendas USING (venda_id) ANTI JOIN produtos USING (produto_id)
GROUP BY produto_id QUALIFY posicao <= 5
