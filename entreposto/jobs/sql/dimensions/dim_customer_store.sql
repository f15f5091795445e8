SELECT * EXCLUDE (fonte_id),
    CASE WHEN nome IS NOT NULL AND distrito IS NOT NULL
              AND data_nascimento IS NOT NULL AND genero IS NOT NULL THEN 'keep'
         WHEN cliente_id IN (SELECT sk FROM resolve_identity_online) THEN 'skip_update'
         ELSE 'quarantine' END AS acao
FROM merged_customers WHERE fonte_id = 1
