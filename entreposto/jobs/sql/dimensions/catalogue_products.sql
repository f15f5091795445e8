WITH labels AS (
    SELECT produto_id, produto_preco,
        [CASE WHEN cell NOT IN ('', 'nan', 'none') THEN left(cell, 45) END
         FOR cell IN [produto_nome, marca, produto_categoria, produto_subcategoria]] AS label
    FROM produtos
)
SELECT produto_id, label[1] AS nome, coalesce(label[2], 'Desconhecida') AS marca,
    coalesce(label[3], 'Sem Categoria') AS categoria,
    coalesce(label[4], 'Sem Subcategoria') AS subcategoria, produto_preco::DECIMAL(19, 2) AS preco
FROM labels
