SELECT review_id, word,
    row_number() OVER (PARTITION BY review_id ORDER BY count(*) DESC, min(position)) AS place
FROM review_terms GROUP BY review_id, word QUALIFY place <= 3
