"""Declared schemas of the source tables. Nothing is inferred from the data."""

# The store export's six parallel lists, each with one element per unit sold.
STORE_LISTS = (
    "produtos_id",
    "produtos_nome",
    "marca",
    "produto_categoria",
    "produto_subcategoria",
    "produtos_preco",
)

# The fields of a store export record.
STORE_FIELDS = (
    "vendas_id",
    "data",
    "cliente_id",
    "primeiro_nome",
    "ultimo_nome",
    "email",
    "nif",
    "data_nascimento",
    "genero",
    "concelho",
    "distrito",
    *STORE_LISTS,
)

SCHEMAS = {
    "clientes": (
        "cliente_id bigint, nome string, nif string, email string, data_nascimento date, "
        "genero string, concelho string, distrito string, chegada timestamp_ntz"
    ),
    "produtos": (
        "produto_id bigint, produto_nome string, marca string, produto_categoria string, "
        "produto_subcategoria string, produto_preco decimal(10,2)"
    ),
    "vendas": (
        "venda_id bigint, data_venda date, valor_total decimal(10,2), cliente_id bigint, "
        "chegada timestamp_ntz"
    ),
    "venda_produto": "id bigint, venda_id bigint, produto_id bigint",
    "vendas_fisicas": (
        "linha bigint, vendas_id bigint, data string, cliente_id bigint, primeiro_nome string, "
        "ultimo_nome string, email string, nif string, data_nascimento string, genero string, "
        "concelho string, distrito string, produtos_id string, produtos_nome string, marca string, "
        "produto_categoria string, produto_subcategoria string, produtos_preco string"
    ),
    "reviews": (
        "review_id string, email string, id_produto bigint, data string, review string, "
        "rating string, chegada timestamp_ntz"
    ),
    "clientes_alteracoes": (
        "alteracao_id bigint, cliente_id bigint, alterado_em timestamp_ntz, nif string, "
        "email string, concelho string, distrito string"
    ),
    "ficheiros": "linha bigint, ficheiro string, texto string",
    "geografia": "ordem bigint, concelho string, distrito string",
    "stop_words": "word string",
    "polarity_lexicon": (
        "word string, polarity decimal(4,2), intensity decimal(4,2), is_negator boolean, "
        "valence decimal(4,2)"
    ),
    "emotion_lexicon": "word string, emotion string",
}
