SELECT emocao, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS quota,
    avg(estrelas) AS estrelas_media
FROM (
    SELECT unnest(split(emocao, ', ')) AS emocao, estrelas
    FROM staged_reviews JOIN review_scores USING (review_id) WHERE polaridade < 0
)
GROUP BY emocao
