SELECT review_id, coalesce(sum(valence), 0)::DECIMAL(19, 2) AS soma,
    soma::DOUBLE / sqrt(soma::DOUBLE * soma::DOUBLE + 15) AS composto
FROM reviews LEFT JOIN review_words USING (review_id) LEFT JOIN polarity_lexicon USING (word)
GROUP BY review_id
