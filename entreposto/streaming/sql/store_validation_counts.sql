SELECT coalesce(distrito, 'Desconhecido') AS distrito,
    CASE WHEN data IS NULL THEN 'bad_date' WHEN ids <> prices OR ids = 0 THEN 'bad_lists'
         WHEN distrito IS NULL THEN 'bad_district' ELSE 'accepted' END AS estado,
    count(*) AS recebidas, count(DISTINCT cells) AS distintas
FROM store_rows
JOIN (SELECT linha, row(*COLUMNS(* EXCLUDE (linha))) AS cells FROM vendas_fisicas) USING (linha)
GROUP BY ALL
