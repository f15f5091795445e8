-- A row for each word of each review.
SELECT review_id, generate_subscripts(words, 1) AS position, unnest(words) AS word
FROM (
    SELECT review_id, regexp_extract_all(
        regexp_replace(lower(review), '\p{Nd}|[^\pL\pN_\t-\r\x85\pZ]', '', 'g'), '[\pL\pN_]+'
    ) AS words
    FROM reviews
)
