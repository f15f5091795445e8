SELECT produto_id, cliente_id, data, zona_id, feedback_id, stored AS polaridade, estrelas
FROM screened_reviews JOIN review_scores USING (review_id) WHERE motivo IS NULL
