SELECT estrelas, emocao, count(*) AS reviews,
    count(*) FILTER (palavras_pontuadas = 0) AS sem_palavras,
    count(*) / sum(count(*)) OVER (PARTITION BY estrelas) AS quota
FROM staged_reviews JOIN review_scores USING (review_id)
GROUP BY estrelas, emocao
