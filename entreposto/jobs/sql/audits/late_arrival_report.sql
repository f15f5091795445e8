WITH arrivals AS (
    SELECT 'vendas' AS origem, data_venda AS data, chegada::DATE AS dia FROM vendas
    UNION ALL
    SELECT 'reviews', d.dia, chegada::DATE FROM reviews r JOIN written_dates d ON d.cell = r.data
)
SELECT origem, date_trunc('week', dia)::DATE AS semana, count(*) AS linhas,
    count(*) FILTER (dia > data) AS atrasadas,
    count(*) FILTER (data < date_trunc('week', dia)) AS perdidas,
    max(dia - data)::INTEGER AS atraso_maximo
FROM arrivals WHERE data IS NOT NULL GROUP BY ALL
