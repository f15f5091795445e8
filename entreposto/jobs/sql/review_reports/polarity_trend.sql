WITH monthly AS (
    SELECT date_trunc('month', data)::DATE AS mes, count(*) AS reviews,
        avg(stored) AS polaridade_media, avg(estrelas) AS estrelas_media
    FROM staged_reviews JOIN review_scores USING (review_id) GROUP BY ALL
)
SELECT m.*, m.polaridade_media - earlier.polaridade_media AS variacao
FROM monthly m LEFT JOIN monthly earlier ON earlier.mes + INTERVAL 1 MONTH = m.mes
