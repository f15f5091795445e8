WITH dated AS (
    SELECT *, (
        SELECT coalesce(max(data_venda), DATE '1900-01-01') FROM vendas
        WHERE chegada < DATE '2025-12-25' AND data_venda < DATE '2025-12-25'
    ) AS ultima_data
    FROM vendas
), baskets AS (
    SELECT venda_id, list(produto_id ORDER BY id) AS ids FROM venda_produto GROUP BY ALL
)
SELECT venda_id, data_venda, valor_total, cliente_id, ultima_data, coalesce(ids, []) AS produtos
FROM dated LEFT JOIN baskets USING (venda_id)
WHERE data_venda > ultima_data AND data_venda < DATE '2026-01-01'
