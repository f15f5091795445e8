SELECT distrito, sum(receita) AS receita, sum(quantidade)::BIGINT AS unidades,
    count(DISTINCT (fonte_id, venda_id)) AS vendas, count(DISTINCT cliente_id) AS clientes
FROM sales_facts JOIN dim_zone USING (zona_id) GROUP BY ALL
