WITH bought AS (
    SELECT sk, valor_total, data_venda,
        date_trunc('month', min(data_venda) OVER (PARTITION BY sk))::DATE AS coorte
    FROM vendas JOIN resolve_identity_online USING (cliente_id)
), cohorts AS (
    SELECT coorte, count(DISTINCT sk) AS size FROM bought GROUP BY ALL
)
SELECT coorte, date_diff('month', coorte, data_venda)::INTEGER AS meses,
    count(DISTINCT sk) AS clientes, count(DISTINCT sk) / max(size) AS retencao,
    sum(valor_total) AS valor
FROM bought JOIN cohorts USING (coorte) GROUP BY ALL
