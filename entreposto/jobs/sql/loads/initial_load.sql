SELECT t.tabela, count(r.tabela) AS linhas,
    CASE WHEN has_customers THEN count(DISTINCT cliente_id) END AS clientes,
    CASE WHEN has_measure THEN coalesce(sum(measure), 0) END AS total
FROM model_tables t LEFT JOIN model_rows r ON r.tabela = t.tabela AND r.extracted
GROUP BY t.tabela, has_customers, has_measure
