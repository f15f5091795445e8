SELECT produto_id, inicio, count(*) AS reviews, count(*) FILTER (estrelas <= 2) AS negativas
FROM (
    SELECT *, date_trunc('week', data)::DATE - unnest([0, 7, 14, 21]) AS inicio
    FROM staged_reviews WHERE produto_id IS NOT NULL
)
GROUP BY ALL HAVING negativas >= 2 AND 2 * negativas >= count(*)
