WITH exported AS (
    SELECT linha, vendas_id, row(*COLUMNS(* EXCLUDE (linha))) AS cells
    FROM vendas_fisicas WHERE vendas_id IS NOT NULL
)
SELECT linha, vendas_id, first(linha) OVER sale AS linha_mantida,
    CASE WHEN cells IS NOT DISTINCT FROM first(cells) OVER sale THEN 'copy'
         ELSE 'conflict' END AS tipo
FROM exported WINDOW sale AS (PARTITION BY vendas_id ORDER BY linha) QUALIFY linha > linha_mantida
