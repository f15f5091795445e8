WITH words AS (
    SELECT review_id, string_agg(word, ' ' ORDER BY position) AS text FROM review_words GROUP BY ALL
), terms AS (
    SELECT review_id, string_agg(word, ' ' ORDER BY position) AS text, count(*) AS n
    FROM review_terms GROUP BY ALL
)
SELECT review_id, coalesce(words.text, '') AS palavras, coalesce(terms.text, '') AS termos,
    coalesce(n, 0)::INTEGER AS n_termos
FROM reviews LEFT JOIN words USING (review_id) LEFT JOIN terms USING (review_id)
