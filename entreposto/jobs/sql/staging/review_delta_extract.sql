WITH dated AS (
    SELECT review_id, email, id_produto, d.dia AS data, review, rating, chegada
    FROM reviews r JOIN written_dates d ON d.cell = r.data
)
SELECT * EXCLUDE (chegada), (
    SELECT coalesce(max(data), DATE '1900-01-01') FROM dated
    WHERE chegada < DATE '2025-12-25' AND data < DATE '2025-12-25'
) AS ultima_data
FROM dated WHERE data > ultima_data AND data < DATE '2026-01-01'
