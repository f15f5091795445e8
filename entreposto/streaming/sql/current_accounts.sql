SELECT cliente_id, nif, email, concelho, distrito, alteracao_id, alterado_em
FROM (
    SELECT * FROM clientes
    UNION ALL BY NAME
    SELECT * FROM clientes_alteracoes WHERE cliente_id IS NOT NULL AND alterado_em IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY cliente_id ORDER BY alterado_em DESC NULLS LAST, alteracao_id DESC
) = 1
