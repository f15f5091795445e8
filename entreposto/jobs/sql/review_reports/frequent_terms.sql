WITH counted AS (
    SELECT coalesce(categoria, 'Sem Categoria') AS categoria, word AS termo, count(*) AS reviews
    FROM staged_reviews JOIN review_top_terms USING (review_id)
    LEFT JOIN catalogue_products USING (produto_id)
    GROUP BY ALL
)
SELECT categoria,
    row_number() OVER (PARTITION BY categoria ORDER BY reviews DESC, termo)::INTEGER AS posicao,
    termo, reviews
FROM counted QUALIFY posicao <= 10
