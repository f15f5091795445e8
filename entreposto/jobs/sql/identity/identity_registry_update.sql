-- The edits that change an account's values are resolved as further rows after the accounts.
WITH RECURSIVE events AS (
    SELECT *, row_number() OVER (ORDER BY is_edit, id) AS step
    FROM (
        SELECT false AS is_edit, origem_id AS id, origem_id AS cliente_id, nif_key, email_key
        FROM customer_records WHERE fonte_id = 0
        UNION
        SELECT true, alteracao_id, cliente_id, CASE WHEN n.number > 0 THEN n.number END, e.usable
        FROM clientes_alteracoes a
        LEFT JOIN written_integers n ON n.cell = a.nif
        LEFT JOIN written_emails e ON e.cell = a.email
        WHERE cliente_id IS NOT NULL
    )
), changes AS (
    SELECT * FROM events
    WINDOW account AS (PARTITION BY cliente_id ORDER BY step)
    QUALIFY lag(step) OVER account IS NULL
        OR nif_key IS DISTINCT FROM lag(nif_key) OVER account
        OR email_key IS DISTINCT FROM lag(email_key) OVER account
), links AS (
    SELECT step,
        CASE WHEN nif_key IS NOT NULL
             THEN nullif(min(step) OVER (PARTITION BY nif_key), step) END AS by_nif,
        CASE WHEN email_key IS NOT NULL
             THEN lag(step) OVER (PARTITION BY email_key ORDER BY step) END AS by_email
    FROM changes
), resolved AS (
    SELECT step, row_number() OVER (ORDER BY step) AS sk, 'new' AS via
    FROM links WHERE by_nif IS NULL AND by_email IS NULL
    UNION ALL
    SELECT l.step, r.sk, CASE WHEN l.by_nif IS NOT NULL THEN 'nif' ELSE 'email' END
    FROM links l JOIN resolved r ON r.step = coalesce(l.by_nif, l.by_email)
)
SELECT id AS alteracao_id, cliente_id, last_value(r.sk IGNORE NULLS) OVER account AS sk,
    coalesce(via, 'unchanged') AS via, lag(r.sk IGNORE NULLS) OVER account AS sk_anterior
FROM events LEFT JOIN resolved r USING (step)
WINDOW account AS (PARTITION BY cliente_id ORDER BY step)
QUALIFY is_edit
