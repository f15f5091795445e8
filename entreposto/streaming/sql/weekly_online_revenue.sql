SELECT date_trunc('week', data)::DATE AS semana, distrito, count(*) AS unidades,
    sum(preco) AS receita
FROM staged_sales WHERE fonte_id = 0 GROUP BY ALL
