-- A row for each row of the model built without date limits, and whether a load for 2026-01-01
-- would extract what it comes from. The store history is always extracted whole.
WITH days AS (
    SELECT d.dia FROM vendas_fisicas v JOIN written_dates d ON d.cell = v.data
), dated(tabela, origem, cliente_id, data, measure, always) AS (
    SELECT 'dimcliente', NULL, cliente_id, NULL, NULL, true FROM dim_customer
    UNION ALL SELECT 'dimproduto', NULL, NULL, NULL, NULL, true FROM dim_product
    UNION ALL SELECT 'dimzona', NULL, NULL, NULL, NULL, true FROM dim_zone
    UNION ALL SELECT 'dimcalendario', NULL, NULL, data, NULL, data IN (SELECT dia FROM days)
    FROM dim_calendar
    UNION ALL SELECT 'dimfeedback', NULL, NULL, data, NULL, data IS NULL FROM typed_reviews
    UNION ALL
    SELECT 'tfvendas', ['online', 'loja'][fonte_id + 1], cliente_id, data, receita, fonte_id = 1
    FROM sales_facts
    UNION ALL SELECT 'tfreviews', 'reviews', cliente_id, data, estrelas, false
    FROM screened_reviews WHERE motivo IS NULL
)
SELECT *, always OR data > DATE '1900-01-01' AND data < DATE '2026-01-01' AS extracted FROM dated
