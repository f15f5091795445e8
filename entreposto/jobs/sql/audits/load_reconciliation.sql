SELECT 'online_customers' AS etapa, count(*) AS lidas, 0::BIGINT AS descartadas,
    count(*) - count(c.cliente_id) AS rejeitadas, count(c.cliente_id) AS aceites,
    count(DISTINCT c.cliente_id) AS saida
FROM resolved_accounts a LEFT JOIN dim_customer_online c ON c.cliente_id = a.sk
UNION ALL
SELECT 'online_items', count(*), count(*) - count(s.id), count(motivo), count(s.id) - count(motivo),
    (SELECT count(*) FROM fact_sales_online)
FROM venda_produto i LEFT JOIN screened_online_items s ON s.id = i.id
UNION ALL
SELECT 'store_rows', count(*), 0, count(motivo), count(*) - count(motivo),
    (SELECT count(*) FROM screened_store_items)
FROM screened_store_rows
UNION ALL
SELECT 'store_items', count(*), 0, count(motivo), count(*) - count(motivo),
    (SELECT count(*) FROM fact_sales_store)
FROM screened_store_items
UNION ALL
SELECT 'reviews', count(*), 0, count(motivo), count(*) - count(motivo), count(*) - count(motivo)
FROM screened_reviews
