WITH reported AS (
    SELECT origem_id AS cliente_id, DATE '1900-01-01' AS dia, distrito
    FROM repair_district WHERE fonte_id = 0
    UNION ALL
    SELECT cliente_id, dia, arg_max(distrito, (alterado_em, alteracao_id))
    FROM district_edits SEMI JOIN clientes USING (cliente_id) GROUP BY ALL
), changes AS (
    SELECT * FROM reported
    QUALIFY distrito IS DISTINCT FROM lag(distrito) OVER (PARTITION BY cliente_id ORDER BY dia)
)
SELECT cliente_id, dia AS data_inicio,
    lead(dia) OVER (PARTITION BY cliente_id ORDER BY dia) AS data_fim,
    distrito, data_fim IS NULL AS atual
FROM changes
