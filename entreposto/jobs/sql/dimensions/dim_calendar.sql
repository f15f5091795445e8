SELECT data, dayname(data) AS dia_semana, week(data)::INTEGER AS semana,
    month(data)::INTEGER AS mes, quarter(data)::INTEGER AS trimestre, year(data)::INTEGER AS ano
FROM (SELECT data_venda AS data FROM vendas UNION SELECT dia FROM written_dates)
WHERE data IS NOT NULL
