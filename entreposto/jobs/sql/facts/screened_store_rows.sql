SELECT *,
    CASE WHEN data IS NULL THEN 'CSV: Data Nula ou Invalida (Pre-Explode)'
         WHEN ids <> prices THEN 'CSV: Listas desiguais' END AS motivo
FROM store_rows
