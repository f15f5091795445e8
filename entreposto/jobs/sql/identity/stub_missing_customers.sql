SELECT cliente_id,
    (SELECT coalesce(max(sk), 0) FROM resolve_identity_online)
        + row_number() OVER (ORDER BY cliente_id) AS sk,
    count(*) AS vendas, min(data_venda) AS primeira_venda
FROM vendas SEMI JOIN venda_produto USING (venda_id) ANTI JOIN clientes USING (cliente_id)
GROUP BY cliente_id
