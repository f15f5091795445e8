-- Each pass lets the rows that are first on both their values found a customer, and drops their
-- rivals. Every other row matches an account, or a founder that precedes it.
WITH RECURSIVE nifs AS (
    SELECT nif_key, arg_max(sk, origem_id) AS sk FROM resolved_accounts GROUP BY ALL
), emails AS (
    SELECT email_key, arg_max(sk, origem_id) AS sk FROM resolved_accounts GROUP BY ALL
), buyers AS (
    SELECT origem_id AS linha, nif_key, email_key, nifs.sk AS nif_sk, emails.sk AS email_sk
    FROM customer_records LEFT JOIN nifs USING (nif_key) LEFT JOIN emails USING (email_key)
    WHERE fonte_id = 1
), passes AS (
    SELECT linha, nif_key, email_key, false AS founds
    FROM buyers WHERE nif_sk IS NULL AND email_sk IS NULL
    UNION ALL
    SELECT linha, nif_key, email_key,
        (nif_key IS NULL OR linha = min(linha) OVER (PARTITION BY nif_key))
        AND (email_key IS NULL OR linha = min(linha) OVER (PARTITION BY email_key))
    FROM (
        SELECT * FROM passes
        QUALIFY NOT founds
            AND (nif_key IS NULL OR NOT bool_or(founds) OVER (PARTITION BY nif_key))
            AND (email_key IS NULL OR NOT bool_or(founds) OVER (PARTITION BY email_key))
    )
), founders AS (
    SELECT *, (SELECT coalesce(max(sk), 0) FROM resolved_accounts)
        + row_number() OVER (ORDER BY linha) AS sk
    FROM passes WHERE founds
)
SELECT b.linha, coalesce(b.nif_sk, n.sk, b.email_sk, e.sk, own.sk) AS sk,
    CASE WHEN coalesce(b.nif_sk, n.sk) IS NOT NULL THEN 'nif'
         WHEN coalesce(b.email_sk, e.sk) IS NOT NULL THEN 'email'
         ELSE 'new' END AS via
FROM buyers b
LEFT JOIN founders n ON n.nif_key = b.nif_key AND n.linha < b.linha
LEFT JOIN founders e ON e.email_key = b.email_key AND e.linha < b.linha
LEFT JOIN founders own ON own.linha = b.linha
