SELECT date_trunc('month', data)::DATE AS mes,
    coalesce(sum(preco) FILTER (fonte_id = 0), 0) AS receita_online,
    coalesce(sum(preco) FILTER (fonte_id = 1), 0) AS receita_loja,
    count(*) FILTER (fonte_id = 0) AS unidades_online,
    count(*) FILTER (fonte_id = 1) AS unidades_loja,
    count(DISTINCT venda_id) FILTER (fonte_id = 0) AS vendas_online,
    count(DISTINCT venda_id) FILTER (fonte_id = 1) AS vendas_loja,
    receita_online::DOUBLE / nullif(vendas_online, 0) AS venda_media_online,
    receita_loja::DOUBLE / nullif(vendas_loja, 0) AS venda_media_loja
FROM staged_sales GROUP BY mes
