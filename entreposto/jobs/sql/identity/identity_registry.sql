SELECT 'nif' AS key_type, nif_key::VARCHAR AS key_value, arg_max(sk, (fonte_id, origem_id)) AS sk
FROM registering_records WHERE nif_key IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'email', email_key, arg_max(sk, (fonte_id, origem_id))
FROM registering_records WHERE email_key IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'email', e.usable, sk
FROM resolve_identity_reviews JOIN reviews r USING (review_id)
JOIN written_emails e ON e.cell = r.email
WHERE via = 'new' AND e.usable IS NOT NULL
UNION ALL
SELECT 'counter', 'current_sk', coalesce(max(sk), 0)
FROM (SELECT sk FROM registering_records UNION ALL SELECT sk FROM resolve_identity_reviews)
