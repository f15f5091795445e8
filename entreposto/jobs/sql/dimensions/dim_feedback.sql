SELECT row_number() OVER (ORDER BY review_id) AS feedback_id, review_id,
    coalesce(string_agg(word, ', ' ORDER BY place), 'n/a') AS top3termos, emocao AS top3emocoes
FROM review_scores LEFT JOIN review_top_terms USING (review_id)
GROUP BY review_id, emocao
