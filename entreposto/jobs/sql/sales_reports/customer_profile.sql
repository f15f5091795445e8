WITH bought AS (
    SELECT cliente_id, count(DISTINCT venda_id) FILTER (fonte_id = 0) AS online,
        count(DISTINCT venda_id) FILTER (fonte_id = 1) AS store,
        sum(receita) AS receita, max(data) AS ultima_compra
    FROM sales_facts GROUP BY ALL
), said AS (
    SELECT cliente_id, count(*) AS n, avg(polaridade) AS polaridade_media,
        avg(estrelas) AS estrelas_media
    FROM fact_reviews GROUP BY ALL
)
SELECT cliente_id, distrito,
    CASE WHEN online > 0 AND store > 0 THEN 'both' WHEN online > 0 THEN 'online'
         WHEN store > 0 THEN 'store' ELSE 'none' END AS canal,
    coalesce(online, 0) AS vendas_online, coalesce(store, 0) AS vendas_loja,
    coalesce(receita, 0) AS receita, ultima_compra, coalesce(n, 0) AS reviews,
    polaridade_media, estrelas_media
FROM dim_customer LEFT JOIN bought USING (cliente_id) LEFT JOIN said USING (cliente_id)
