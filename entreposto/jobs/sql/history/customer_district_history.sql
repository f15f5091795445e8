WITH account_days AS (
    SELECT origem_id AS cliente_id, DATE '1900-01-01' AS dia, distrito, NULL AS recency
    FROM repair_district WHERE fonte_id = 0
    UNION ALL
    SELECT cliente_id, dia, arg_max(distrito, (alterado_em, alteracao_id)),
        max((alterado_em, alteracao_id))
    FROM district_edits GROUP BY ALL
), account_moves AS (
    SELECT * FROM account_days
    QUALIFY distrito <> lag(distrito) OVER (PARTITION BY cliente_id ORDER BY dia)
), reported AS (
    SELECT cliente_id, DATE '1900-01-01' AS dia, distrito FROM dim_customer
    UNION ALL
    SELECT sk, dia, arg_max(distrito, recency)
    FROM account_moves JOIN resolve_identity_online USING (cliente_id)
    WHERE sk IN (SELECT cliente_id FROM dim_customer) GROUP BY ALL
), changes AS (
    SELECT * FROM reported
    QUALIFY distrito IS DISTINCT FROM lag(distrito) OVER (PARTITION BY cliente_id ORDER BY dia)
)
SELECT cliente_id, dia AS data_inicio,
    lead(dia) OVER (PARTITION BY cliente_id ORDER BY dia) AS data_fim,
    distrito, data_fim IS NULL AS atual
FROM changes
