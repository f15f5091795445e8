"""Map column names and aliases from exports and databases to the declared schemas."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from entreposto.operators.districts import UNKNOWN
from entreposto.sources.schemas import SCHEMAS, STORE_FIELDS


def normalize_column_name(column: str) -> str:
    """Normalize a column name like a file header: ``N.I.F. Cliente`` becomes ``nif_cliente``."""
    decomposed = unicodedata.normalize("NFD", column.strip().lower())
    unaccented = "".join(char for char in decomposed if not unicodedata.combining(char))
    return unaccented.translate(str.maketrans(" -", "__", "."))


@dataclass(frozen=True)
class Field:
    """A source column, resolved by name, then by the first matching alias, then to a default."""

    name: str
    aliases: tuple[str, ...] = ()
    if_absent: str | None = None

    @property
    def names(self) -> tuple[str, ...]:
        return self.name, *self.aliases

    def among(self, columns: Iterable[str]) -> str | None:
        """Return the column whose normalized name matches this field, or ``None``."""
        name_map = {
            normalize_column_name(column): column for column in reversed(list(columns))
        }
        return next((name_map[name] for name in self.names if name in name_map), None)


# The first field of each online shop table is its primary key.
CUSTOMER_COLUMNS = (
    Field("cliente_id", ("id", "id_cliente")),
    Field("nome", if_absent="Sem Nome"),
    Field("nif", ("nif_cliente",)),
    Field("email"),
    Field("data_nascimento"),
    Field("genero", if_absent=UNKNOWN),
    Field("concelho"),
    Field("distrito", if_absent=UNKNOWN),
)
PRODUCT_COLUMNS = (
    Field("produto_id", ("id",)),
    Field("produto_nome", ("nome",)),
    Field("marca"),
    Field("produto_categoria", ("categoria",)),
    Field("produto_subcategoria", ("subcategoria",)),
    Field("produto_preco", ("preco",), if_absent="0"),
)
SALE_COLUMNS = (
    Field("venda_id"),
    Field("data_venda", ("data", "date")),
    Field("valor_total"),
    Field("cliente_id"),
)
ITEM_COLUMNS = (Field("id"), Field("venda_id"), Field("produto_id"))

STORE_COLUMNS = tuple(Field(name) for name in STORE_FIELDS)

SHOP_TABLES = {
    "clientes": CUSTOMER_COLUMNS,
    "produtos": PRODUCT_COLUMNS,
    "vendas": SALE_COLUMNS,
    "venda_produto": ITEM_COLUMNS,
}
# Shop columns that must be present because they have no sensible default.
_REQUIRED_COLUMNS = {"id", "cliente_id", "produto_id", "venda_id", "data_venda"}


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Resolve a shop table's column aliases and cast it to its declared schema."""
    fields = {field.name: field for field in SHOP_TABLES[table]}
    columns = []
    for schema_field in StructType.fromDDL(SCHEMAS[table]):
        target = fields.get(schema_field.name, Field(schema_field.name))
        source_column = target.among(df.columns)
        if not source_column and target.name in _REQUIRED_COLUMNS:
            raise ValueError(
                f"Table {table} has none of the columns {', '.join(target.names)}"
            )
        value = col(f"`{source_column}`") if source_column else lit(target.if_absent)
        columns.append(value.cast(schema_field.dataType).alias(target.name))
    return df.select(*columns)
