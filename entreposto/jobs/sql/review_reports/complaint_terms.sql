WITH counted AS (
    SELECT coalesce(categoria, 'Sem Categoria') AS categoria, word AS termo,
        count(DISTINCT review_id) FILTER (estrelas <= 2) AS queixas,
        count(DISTINCT review_id) FILTER (estrelas > 2) AS outras
    FROM staged_reviews JOIN review_terms USING (review_id)
    LEFT JOIN catalogue_products USING (produto_id)
    GROUP BY ALL
), scored AS (
    SELECT *, queixas / (queixas + outras + 10) AS indice FROM counted WHERE queixas >= 2
)
SELECT categoria,
    row_number() OVER (PARTITION BY categoria ORDER BY indice DESC, termo)::INTEGER AS posicao,
    termo, queixas, outras, indice
FROM scored QUALIFY posicao <= 10
