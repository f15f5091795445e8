WITH rejects(entidade, motivo_quarentena, referencia) AS (
    SELECT 'dim_cliente_sql', 'Cliente SQL incompleto', cliente_id::VARCHAR
    FROM merged_customers WHERE fonte_id = 0 AND nome IS NULL
    UNION ALL SELECT 'dim_cliente_csv', 'CSV: Cliente NOVO incompleto', cliente_id::VARCHAR
    FROM dim_customer_store WHERE acao = 'quarantine'
    UNION ALL SELECT 'dim_produto_csv', 'CSV: Listas desiguais', linha::VARCHAR
    FROM store_rows WHERE NOT all_equal
    UNION ALL SELECT 'dim_produto_csv', 'CSV: Produto sem ID', linha || ':' || posicao
    FROM list_positions JOIN store_rows USING (linha) WHERE all_equal AND produto_id IS NULL
    UNION ALL SELECT 'dim_produto_csv', 'CSV: Produto incompleto', produto_id::VARCHAR
    FROM merged_store_products WHERE nome IS NULL OR preco IS NULL
    UNION ALL SELECT 'tf_vendas_sql', motivo, id::VARCHAR FROM screened_online_items
    UNION ALL SELECT 'tf_vendas_csv', motivo, linha::VARCHAR FROM screened_store_rows
    UNION ALL SELECT 'tf_vendas_csv', motivo, linha || ':' || posicao FROM screened_store_items
    UNION ALL SELECT 'tf_reviews', motivo, review_id FROM screened_reviews
)
SELECT *, replace(replace(lower(motivo_quarentena), ':', ''), ' ', '_') AS pasta,
    TIMESTAMP '2026-01-01 00:00:00' AS data_rejeicao
FROM rejects WHERE motivo_quarentena IS NOT NULL
