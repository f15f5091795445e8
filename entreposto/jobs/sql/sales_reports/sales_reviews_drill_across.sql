WITH sold AS (
    SELECT produto_id, year(data)::INTEGER AS ano, sum(preco) AS receita, count(*) AS unidades
    FROM staged_sales GROUP BY ALL
), said AS (
    SELECT produto_id, year(data)::INTEGER AS ano, count(*) AS n, avg(estrelas) AS estrelas_media,
        avg(stored) AS polaridade_media
    FROM staged_reviews JOIN review_scores USING (review_id)
    WHERE produto_id IS NOT NULL GROUP BY ALL
)
SELECT produto_id, ano, coalesce(receita, 0) AS receita, coalesce(unidades, 0) AS unidades,
    coalesce(n, 0) AS reviews, estrelas_media, polaridade_media
FROM sold FULL JOIN said USING (produto_id, ano)
