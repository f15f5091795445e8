WITH totals AS (
    SELECT distrito, year(data)::INTEGER AS ano, produto_id, sum(preco) AS receita,
        count(*) AS unidades
    FROM staged_sales WHERE distrito <> 'Desconhecido' GROUP BY ALL
)
SELECT distrito, ano, row_number() OVER (peers ORDER BY receita DESC, produto_id)::INT AS posicao,
    produto_id, receita, unidades,
    receita::DOUBLE / nullif(sum(receita) OVER peers, 0)::DOUBLE AS quota
FROM totals WINDOW peers AS (PARTITION BY distrito, ano) QUALIFY posicao <= 5
