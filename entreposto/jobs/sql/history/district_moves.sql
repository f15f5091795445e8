SELECT year(later.data_inicio)::INTEGER AS ano, earlier.distrito AS origem,
    later.distrito AS destino, count(*) AS mudancas, count(DISTINCT cliente_id) AS clientes
FROM customer_scd4 earlier JOIN customer_scd4 later USING (cliente_id)
WHERE earlier.data_fim = later.data_inicio AND earlier.distrito <> 'Desconhecido'
GROUP BY ALL
