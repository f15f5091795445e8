WITH totals AS (
    SELECT nivel::INTEGER AS nivel, [categoria, subcategoria, marca][:nivel] AS path,
        sum(s.preco) AS receita, count(*) AS unidades, count(DISTINCT produto_id) AS produtos
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS nivel FROM staged_sales) s
    JOIN dim_product USING (produto_id)
    GROUP BY ALL
)
SELECT t.nivel, coalesce(t.path[1], '*') AS categoria, coalesce(t.path[2], '*') AS subcategoria,
    coalesce(t.path[3], '*') AS marca, t.receita, t.unidades, t.produtos,
    t.receita::DOUBLE / nullif(parent.receita, 0)::DOUBLE AS quota
FROM totals t
LEFT JOIN totals parent ON parent.nivel = t.nivel - 1 AND parent.path = array_pop_back(t.path)
