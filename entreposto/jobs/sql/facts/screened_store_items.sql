SELECT linha, posicao, r.vendas_id AS venda_id, i.produto_id, x.sk AS cliente_id, r.data,
    z.zona_id, i.preco,
    CASE WHEN x.na_dimensao IS NOT TRUE THEN 'CSV: Cliente inexistente na Dimensao'
         WHEN z.zona_id IS NULL THEN 'CSV: Distrito invalido'
         WHEN p.produto_id IS NULL THEN 'CSV: Produto desconhecido'
         WHEN i.preco IS NULL OR r.vendas_id IS NULL THEN 'CSV: Preco ou venda em falta'
    END AS motivo
FROM store_sale_items i
JOIN screened_store_rows r USING (linha)
LEFT JOIN customer_crosswalk x ON x.fonte_id = 1 AND x.cliente_id_origem = r.cliente_id
LEFT JOIN dim_zone z ON z.distrito = r.distrito
LEFT JOIN dim_product p ON p.produto_id = i.produto_id
WHERE r.motivo IS NULL
