SELECT review_id, r.produto_id, a.sk AS cliente_id, r.data, z.zona_id, r.estrelas,
    row_number() OVER (ORDER BY review_id) AS feedback_id,
    CASE WHEN z.zona_id IS NULL THEN 'Cliente sem distrito ou Zona inexistente'
         WHEN r.data IS NULL THEN 'Data invalida'
         WHEN r.estrelas IS NULL THEN 'Rating invalido'
         WHEN p.produto_id IS NULL THEN 'Produto inexistente' END AS motivo
FROM typed_reviews r
JOIN resolve_identity_reviews a USING (review_id)
LEFT JOIN dim_customer c ON c.cliente_id = a.sk
LEFT JOIN dim_zone z ON z.distrito = c.distrito
LEFT JOIN dim_product p ON p.produto_id = r.produto_id
