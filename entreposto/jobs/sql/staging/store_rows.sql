-- Each store row with its date, its repaired district and the lengths of its lists.
WITH lengths AS (
    SELECT linha, count(*) FILTER (lista = 'produtos_id') AS ids,
        count(*) FILTER (lista = 'produtos_preco') AS prices,
        count(*) = 6 * max(posicao) AS all_equal
    FROM list_elements GROUP BY ALL
)
SELECT linha, vendas_id, v.cliente_id, d.dia AS data, p.distrito, coalesce(ids, 0) AS ids,
    coalesce(prices, 0) AS prices, coalesce(all_equal, true) AS all_equal
FROM vendas_fisicas v
LEFT JOIN lengths USING (linha)
LEFT JOIN written_dates d ON d.cell = v.data
JOIN written_places p ON p.cells = [v.distrito, v.concelho]
