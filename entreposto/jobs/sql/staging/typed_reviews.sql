SELECT review_id, e.usable AS email, id_produto AS produto_id, d.dia AS data,
    CASE WHEN n.number BETWEEN 1 AND 5 THEN n.number END::INTEGER AS estrelas
FROM reviews r
LEFT JOIN written_emails e ON e.cell = r.email
LEFT JOIN written_dates d ON d.cell = r.data
LEFT JOIN written_integers n ON n.cell = r.rating
