WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY produto_id) AS baskets
    FROM (SELECT DISTINCT venda_id, produto_id FROM venda_produto)
)
SELECT a.produto_id AS produto_a, b.produto_id AS produto_b, count(*) AS juntos,
    a.baskets AS vendas_a, b.baskets AS vendas_b,
    count(*) * (SELECT count(DISTINCT venda_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.venda_id = b.venda_id AND a.produto_id < b.produto_id
GROUP BY a.produto_id, b.produto_id, a.baskets, b.baskets HAVING count(*) >= 3
