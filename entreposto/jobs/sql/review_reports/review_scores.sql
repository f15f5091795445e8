-- Scores are counted in hundred-thousandths, so that thresholds and rounding are exact.
WITH scores AS (
    SELECT review_id,
        (l.polarity * coalesce(lag(l.intensity) OVER text, 1)
         * CASE WHEN lag(l.is_negator) OVER text THEN -50000 ELSE 100000 END)::BIGINT AS score
    FROM review_words LEFT JOIN polarity_lexicon l USING (word)
    WINDOW text AS (PARTITION BY review_id ORDER BY position)
), sums AS (
    SELECT review_id, count(score) AS n, greatest(count(score), 1) * 100000 AS whole,
        greatest(-whole, least(whole, coalesce(sum(score), 0))) AS part
    FROM reviews LEFT JOIN scores USING (review_id) GROUP BY review_id
)
SELECT review_id, n::INTEGER AS palavras_pontuadas, part / whole AS polaridade,
    CASE WHEN 2 * part > whole THEN 'Felicidade, Entusiasmo'
         WHEN part > 0 THEN 'Satisfação'
         WHEN part = 0 THEN 'Neutro'
         WHEN 2 * part >= -whole THEN 'Tristeza'
         ELSE 'Raiva, Deceção' END AS emocao,
    ((sign(part) * ((200 * abs(part) + whole) // (2 * whole)))::INT * 0.01)::DECIMAL(8, 2) AS stored
FROM sums
