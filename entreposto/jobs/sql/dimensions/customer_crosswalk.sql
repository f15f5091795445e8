SELECT *, sk IN (SELECT cliente_id FROM dim_customer) AS na_dimensao
FROM (
    SELECT fonte_id, cliente_id_origem, sk FROM resolved_accounts
    UNION ALL
    SELECT b.fonte_id, b.cliente_id_origem, arg_min(b.sk, b.origem_id)
    FROM resolved_buyers b JOIN dim_customer_store s ON s.cliente_id = b.sk
    WHERE s.acao <> 'quarantine' AND b.cliente_id_origem IS NOT NULL
    GROUP BY ALL
)
