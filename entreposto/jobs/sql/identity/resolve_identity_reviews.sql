WITH known AS (
    SELECT email_key, arg_max(sk, (fonte_id, origem_id)) AS sk FROM registering_records GROUP BY ALL
), authors AS (
    SELECT review_id, k.sk,
        CASE WHEN e.usable IS NULL THEN review_id
             ELSE min(review_id) OVER (PARTITION BY e.usable) END AS first_review
    FROM reviews r
    LEFT JOIN written_emails e ON e.cell = r.email
    LEFT JOIN known k ON k.email_key = e.usable
)
SELECT review_id, sk, 'email' AS via, true AS conhecido FROM authors WHERE sk IS NOT NULL
UNION ALL
SELECT review_id,
    (SELECT coalesce(max(sk), 0) FROM registering_records)
        + dense_rank() OVER (ORDER BY first_review),
    CASE WHEN review_id = first_review THEN 'new' ELSE 'email' END, false
FROM authors WHERE sk IS NULL
