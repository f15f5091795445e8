WITH records AS (
    SELECT nif_key, email_key, sk FROM resolved_accounts
    UNION ALL SELECT nif_key, email_key, sk FROM resolved_buyers
)
SELECT key_type, key_value, count(DISTINCT sk) AS sks, min(sk) AS sk_minimo, count(*) AS linhas
FROM (
    SELECT 'nif' AS key_type, nif_key::VARCHAR AS key_value, sk FROM records
    UNION ALL SELECT 'email', email_key, sk FROM records
)
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT sk) > 1
