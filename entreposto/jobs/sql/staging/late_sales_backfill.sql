WITH lines AS (
    SELECT venda_id, produto_id, data_venda AS data, count(*) AS quantidade,
        chegada < DATE '2025-12-25' AND data_venda < DATE '2025-12-25' AS loaded
    FROM vendas JOIN venda_produto USING (venda_id) GROUP BY ALL
), marked AS (
    SELECT *, coalesce(max(data) FILTER (loaded) OVER (), DATE '1900-01-01') AS mark FROM lines
)
SELECT venda_id, produto_id, data, quantidade, data <= mark AS atrasada
FROM marked WHERE NOT loaded AND data > mark - 14 AND data < DATE '2026-01-01'
