WITH mentions AS (
    SELECT review_id, emotion, count(*) AS n
    FROM review_words JOIN (SELECT DISTINCT word, emotion FROM emotion_lexicon) USING (word)
    GROUP BY ALL
), ranked AS (
    SELECT review_id, list(emotion ORDER BY n DESC, emotion) AS emotions, sum(n) AS n
    FROM mentions GROUP BY ALL
)
SELECT review_id, coalesce(array_to_string(emotions[1:3], ', '), 'n/a') AS emocoes,
    coalesce(n, 0)::BIGINT AS mencoes
FROM reviews LEFT JOIN ranked USING (review_id)
