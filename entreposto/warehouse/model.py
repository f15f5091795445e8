"""The dimensional model: five dimensions, two fact tables and the customer district history."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Values of ``fonte_id``, the sales channel.
ONLINE = 0
STORE = 1


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition. Setting ``dated_by`` also partitions by that column's year."""

    name: str
    schema: str
    key: tuple[str, ...] = ()
    foreign_keys: Mapping[str, Table] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    dated_by: str | None = None

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.fields.fieldNames()


# Reads a table as a DataFrame, from a warehouse or any other source.
ReadTable = Callable[[Table], DataFrame]

CUSTOMERS = Table(
    "dimcliente",
    "cliente_id bigint, nome string, email string, data_nascimento date, nif bigint, "
    "genero string, distrito string",
    key=("cliente_id",),
)
PRODUCTS = Table(
    "dimproduto",
    "produto_id bigint, nome string, marca string, categoria string, subcategoria string, "
    "preco decimal(19,2)",
    key=("produto_id",),
)
CALENDAR = Table(
    "dimcalendario",
    "data date, dia_semana string, semana int, mes int, trimestre int, ano int",
    key=("data",),
)
ZONES = Table(
    "dimzona", "zona_id bigint, nome string, distrito string", key=("zona_id",)
)
FEEDBACK = Table(
    "dimfeedback",
    "feedback_id bigint, top3termos string, top3emocoes string",
    key=("feedback_id",),
)

_CONFORMED_DIMENSIONS = {
    "cliente_id": CUSTOMERS,
    "produto_id": PRODUCTS,
    "data": CALENDAR,
    "zona_id": ZONES,
}

SALES = Table(
    "tfvendas",
    "venda_id bigint, produto_id bigint, cliente_id bigint, data date, zona_id bigint, "
    "fonte_id int, quantidade bigint, precounitario decimal(19,2)",
    key=("venda_id", "produto_id", "cliente_id", "data", "zona_id", "fonte_id"),
    foreign_keys=_CONFORMED_DIMENSIONS,
    partition_by=("fonte_id",),
    dated_by="data",
)
REVIEWS = Table(
    "tfreviews",
    "produto_id bigint, cliente_id bigint, data date, zona_id bigint, feedback_id bigint, "
    "polaridade decimal(8,2), estrelas int",
    key=("produto_id", "cliente_id", "data", "zona_id", "feedback_id"),
    foreign_keys={**_CONFORMED_DIMENSIONS, "feedback_id": FEEDBACK},
    dated_by="data",
)
CUSTOMER_HISTORY = Table(
    "dimclientehistorico",
    "cliente_id bigint, data_inicio date, data_fim date, distrito string",
    key=("cliente_id", "data_inicio", "data_fim"),
    foreign_keys={"cliente_id": CUSTOMERS},
)

# In dependency order: each table comes after the tables it references.
MODEL = (
    CUSTOMERS,
    PRODUCTS,
    CALENDAR,
    ZONES,
    FEEDBACK,
    SALES,
    REVIEWS,
    CUSTOMER_HISTORY,
)

# Mappings from source IDs to the model's surrogate keys.
CARDS = Table(
    "mapa_cartoes", "cliente_id_origem bigint, sk bigint", key=("cliente_id_origem",)
)
CROSSWALK = Table(
    "mapa_clientes",
    "fonte_id int, cliente_id_origem bigint, sk bigint",
    key=("fonte_id", "cliente_id_origem"),
)
FEEDBACK_KEYS = Table(
    "mapa_feedback", "review_id string, feedback_id bigint", key=("review_id",)
)
