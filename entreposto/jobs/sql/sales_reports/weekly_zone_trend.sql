WITH weekly AS (
    SELECT distrito, date_trunc('week', data)::DATE AS semana, sum(preco) AS receita
    FROM staged_sales GROUP BY ALL
), weeks AS (
    SELECT distrito,
        unnest(generate_series(min(semana), max(semana), INTERVAL 7 DAY))::DATE AS semana
    FROM weekly GROUP BY distrito
), unbroken AS (
    SELECT distrito, semana, coalesce(receita, 0) AS receita
    FROM weeks LEFT JOIN weekly USING (distrito, semana)
)
SELECT *, avg(receita) OVER (timeline ROWS 3 PRECEDING) AS media_4_semanas,
    lag(receita, 52) OVER timeline AS receita_ano_anterior
FROM unbroken WINDOW timeline AS (PARTITION BY distrito ORDER BY semana)
