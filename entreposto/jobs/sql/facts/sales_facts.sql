SELECT *, quantidade * precounitario::DECIMAL(38, 2) AS receita
FROM (SELECT * FROM fact_sales_online UNION ALL SELECT * FROM fact_sales_store)
