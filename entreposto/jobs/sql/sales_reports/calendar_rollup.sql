SELECT nivel, periodo, sum(preco) AS receita, count(*) AS unidades,
    count(DISTINCT (fonte_id, venda_id)) AS vendas
FROM (
    SELECT *, unnest(['date', 'month', 'quarter', 'year', 'total']) AS nivel,
        unnest([strftime(data, '%Y-%m-%d'), strftime(data, '%Y-%m'),
                strftime(data, '%Y-Q') || quarter(data), strftime(data, '%Y'), 'total']) AS periodo
    FROM staged_sales
)
GROUP BY ALL
