-- The records that register their values: all accounts, and the store rows that matched nothing.
SELECT fonte_id, origem_id, nif_key, email_key, sk FROM resolved_accounts
UNION ALL
SELECT fonte_id, origem_id, nif_key, email_key, sk FROM resolved_buyers WHERE via = 'new'
