SELECT i.id, venda_id, produto_id, a.sk AS cliente_id, v.data_venda AS data, z.zona_id, p.preco,
    CASE WHEN p.preco IS NULL THEN 'SQL: Produto inexistente na Dimensao'
         WHEN z.zona_id IS NULL THEN 'SQL: Zona inexistente'
         WHEN c.cliente_id IS NULL THEN 'SQL: Cliente ID nao resolvido' END AS motivo
FROM venda_produto i
JOIN vendas v USING (venda_id)
LEFT JOIN dim_product p USING (produto_id)
LEFT JOIN resolved_accounts a ON a.origem_id = v.cliente_id
LEFT JOIN dim_zone z ON z.distrito = a.distrito
LEFT JOIN dim_customer c ON c.cliente_id = a.sk
