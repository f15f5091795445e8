-- The six lists side by side. A row without any element has one position, of nulls.
SELECT linha, coalesce(posicao, 1) AS posicao,
    max(whole) FILTER (lista = 'produtos_id') AS produto_id,
    max(label) FILTER (lista = 'produtos_nome') AS nome,
    max(label) FILTER (lista = 'marca') AS marca,
    max(label) FILTER (lista = 'produto_categoria') AS categoria,
    max(label) FILTER (lista = 'produto_subcategoria') AS subcategoria,
    max(price) FILTER (lista = 'produtos_preco') AS preco
FROM (SELECT linha FROM vendas_fisicas)
LEFT JOIN (
    SELECT *, CASE WHEN text NOT IN ('', 'nan') THEN left(text, 45) END AS label FROM list_elements
) USING (linha)
GROUP BY ALL
