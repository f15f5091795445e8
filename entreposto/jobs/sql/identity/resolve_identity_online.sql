-- An account copies the key of the first one with its NIF, or else of the last one with its email.
WITH RECURSIVE links AS (
    SELECT origem_id AS cliente_id,
        CASE WHEN nif_key IS NOT NULL
             THEN nullif(min(origem_id) OVER (PARTITION BY nif_key), origem_id) END AS by_nif,
        CASE WHEN email_key IS NOT NULL
             THEN lag(origem_id) OVER (PARTITION BY email_key ORDER BY origem_id) END AS by_email
    FROM customer_records WHERE fonte_id = 0
), resolved AS (
    SELECT cliente_id, row_number() OVER (ORDER BY cliente_id) AS sk, 'new' AS via
    FROM links WHERE by_nif IS NULL AND by_email IS NULL
    UNION ALL
    SELECT l.cliente_id, r.sk, CASE WHEN l.by_nif IS NOT NULL THEN 'nif' ELSE 'email' END
    FROM links l JOIN resolved r ON r.cliente_id = coalesce(l.by_nif, l.by_email)
)
SELECT * FROM resolved
