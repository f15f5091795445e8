WITH sold AS (
    SELECT *, concat_ws('|', venda_id, produto_id, cliente_id, data, zona_id, fonte_id) AS chave
    FROM sales_facts
), facts AS (
    SELECT 'tfvendas' AS tabela, chave, cliente_id, produto_id, data, zona_id FROM sold
    UNION ALL
    SELECT 'tfreviews', concat_ws('|', produto_id, cliente_id, data, zona_id, feedback_id),
        cliente_id, produto_id, data, zona_id
    FROM fact_reviews
), texts AS (
    SELECT 'dimcliente' AS tabela, cliente_id::VARCHAR AS chave, coluna, cell FROM dim_customer
    UNPIVOT INCLUDE NULLS (cell FOR coluna IN (nome, email, genero, distrito))
    UNION ALL SELECT 'dimproduto', produto_id::VARCHAR, coluna, cell FROM dim_product
    UNPIVOT INCLUDE NULLS (cell FOR coluna IN (nome, marca, categoria, subcategoria))
    UNION ALL SELECT 'dimzona', zona_id::VARCHAR, coluna, cell FROM dim_zone
    UNPIVOT INCLUDE NULLS (cell FOR coluna IN (nome, distrito))
    UNION ALL SELECT 'dimfeedback', feedback_id::VARCHAR, coluna, cell FROM dim_feedback
    UNPIVOT INCLUDE NULLS (cell FOR coluna IN (top3termos, top3emocoes))
), findings(tabela, regra, coluna, chave) AS (
    SELECT tabela, 'not_null', coluna, chave FROM texts WHERE cell IS NULL
    UNION ALL SELECT tabela, 'length', coluna, chave FROM texts
    WHERE length(cell) > CASE coluna WHEN 'genero' THEN 15 ELSE 45 END
    UNION ALL SELECT 'dimcliente', 'range', 'nif', cliente_id::VARCHAR FROM dim_customer
    WHERE try_cast(nif AS INTEGER) IS NULL
    UNION ALL SELECT tabela, 'foreign_key', 'cliente_id', chave
    FROM facts ANTI JOIN dim_customer USING (cliente_id)
    UNION ALL SELECT tabela, 'foreign_key', 'produto_id', chave
    FROM facts ANTI JOIN dim_product USING (produto_id)
    UNION ALL SELECT tabela, 'foreign_key', 'data', chave
    FROM facts ANTI JOIN dim_calendar USING (data)
    UNION ALL SELECT tabela, 'foreign_key', 'zona_id', chave
    FROM facts ANTI JOIN dim_zone USING (zona_id)
    UNION ALL SELECT 'tfvendas', 'primary_key', '*', chave FROM sold
    QUALIFY count(*) OVER (PARTITION BY chave) > 1
)
SELECT *, count(*) AS linhas FROM findings GROUP BY ALL
