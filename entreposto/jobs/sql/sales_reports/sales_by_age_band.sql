WITH aged AS (
    SELECT *, year(data) - year(data_nascimento)
        - (strftime(data, '%m%d') < strftime(data_nascimento, '%m%d'))::INTEGER AS idade
    FROM sales_facts JOIN dim_customer USING (cliente_id)
)
SELECT CASE WHEN idade < 25 THEN '<25' WHEN idade < 35 THEN '25-34' WHEN idade < 45 THEN '35-44'
            WHEN idade < 55 THEN '45-54' WHEN idade < 65 THEN '55-64' ELSE '65+' END AS faixa,
    sum(receita) AS receita, sum(quantidade)::BIGINT AS unidades,
    count(DISTINCT (fonte_id, venda_id)) AS vendas, count(DISTINCT cliente_id) AS clientes
FROM aged GROUP BY ALL
