"""The product dimension: the online catalogue plus store-only products."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, struct, when

from entreposto.functions.numbers import PRICE_TYPE
from entreposto.functions.strings import clip, null_if_in
from entreposto.operators.joins import lookup
from entreposto.operators.screening import (
    REASON,
    Rejects,
    ValidationResult,
    validate_rows,
)
from entreposto.operators.survivorship import first_non_null, merge_with_precedence
from entreposto.plans import store_items
from entreposto.plans.store_items import REJECTED_SALE
from entreposto.scratch import materialize
from entreposto.sources.schemas import STORE_LISTS

# Default values for null dimension attributes.
DEFAULTS = {
    "marca": "Desconhecida",
    "categoria": "Sem Categoria",
    "subcategoria": "Sem Subcategoria",
}

# Maps each text column of the dimension to its name in both sources.
_LABELS = {
    "nome": "produto_nome",
    "marca": "marca",
    "categoria": "produto_categoria",
    "subcategoria": "produto_subcategoria",
}
_STORE_PLACEHOLDERS = ("", "nan")
_POSITION_COLUMNS = "linha", "posicao"

_ENTITY = "dim_produto_csv"
_MISSING_ID_REASON = "CSV: Produto sem ID"
_INCOMPLETE_REASON = "CSV: Produto incompleto"


def _labels(placeholders: Iterable[str]) -> list[Column]:
    return [
        clip(null_if_in(col(source_col), placeholders)).alias(target_col)
        for target_col, source_col in _LABELS.items()
    ]


def conform_online_products(catalogue: DataFrame) -> DataFrame:
    """Conform catalogue rows to the product dimension schema."""
    price = col("produto_preco").cast(PRICE_TYPE).alias("preco")
    return catalogue.select("produto_id", *_labels(["", "nan", "none"]), price).fillna(
        DEFAULTS
    )


@dataclass(frozen=True)
class StoreCatalogue:
    """The store export aggregated into ``entries``: one per product or rejected row or item."""

    entries: ValidationResult

    @property
    def products(self) -> DataFrame:
        return self.entries.accepted.drop(*_POSITION_COLUMNS, REJECTED_SALE)

    @property
    def rejects(self) -> tuple[Rejects, ...]:
        def filter_by_reason(reason: str, *drop_columns: str) -> ValidationResult:
            return ValidationResult(
                self.entries.rows.filter(col(REASON) == reason).drop(*drop_columns)
            )

        return (
            store_items.get_rejected_sales(self.entries).rejects(_ENTITY, "linha"),
            filter_by_reason(_MISSING_ID_REASON).rejects(_ENTITY, *_POSITION_COLUMNS),
            filter_by_reason(_INCOMPLETE_REASON, *_POSITION_COLUMNS).rejects(
                _ENTITY, "produto_id"
            ),
        )


def store_catalogue(store_sales: DataFrame) -> StoreCatalogue:
    """Derive products from store sale items, taking the first non-null value of each field.

    Rejects go through the same aggregation, each in its own group, so lists are parsed only once.
    """
    validated_sales = store_items.validate_lists(store_sales, STORE_LISTS)
    units = store_items.explode_items(validated_sales, ["linha"], STORE_LISTS).rows
    units = units.withColumnRenamed("produtos_nome", "produto_nome")
    labels = _labels(_STORE_PLACEHOLDERS)
    items = validate_rows(
        units.select(
            *_POSITION_COLUMNS, "produto_id", *labels, "preco", REASON, REJECTED_SALE
        ),
        {_MISSING_ID_REASON: isnull("produto_id")},
    )
    position = struct(*_POSITION_COLUMNS)
    fields = [*_LABELS, "preco", REJECTED_SALE]
    entries = (
        items.rows.groupBy(
            "produto_id", REASON, when(isnotnull(REASON), position).alias("_at")
        )
        .agg(*(first_non_null(name, position) for name in fields))
        .select("_at.*", "produto_id", *fields, REASON)
    )
    is_incomplete = isnull("nome") | isnull("preco")
    return StoreCatalogue(
        validate_rows(entries, {_INCOMPLETE_REASON: is_incomplete}).materialized()
    )


def get_sale_prices(catalogue: DataFrame, store_sales: DataFrame) -> DataFrame:
    """Return ``produto_id`` and ``preco``, the only product columns needed to build facts.

    Items are reduced to one price per product before any shuffle, and text columns are pruned.
    """
    list_columns = (*store_items.SALE_LISTS, "produtos_nome")
    validated_sales = store_items.validate_lists(store_sales, STORE_LISTS)
    items = store_items.explode_items(
        validated_sales, ["linha"], list_columns
    ).accepted.dropna(subset=["produto_id"])
    has_name = null_if_in(col("produtos_nome"), _STORE_PLACEHOLDERS).isNotNull()
    store_prices = items.groupBy("produto_id").agg(
        first_non_null("preco", struct(*_POSITION_COLUMNS)),
        bool_or(has_name).alias("_named"),
    )
    valid_store_prices = store_prices.filter(col("_named") & isnotnull("preco")).drop(
        "_named"
    )
    catalogue_prices = conform_online_products(catalogue).select("produto_id", "preco")
    return materialize(
        merge_with_precedence(catalogue_prices, valid_store_prices, "produto_id")
    )


def build_product_dimension(
    catalogue: DataFrame, store_products: DataFrame
) -> DataFrame:
    """Build the dimension. Catalogue rows take precedence; store values never fill their nulls."""
    return merge_with_precedence(
        conform_online_products(catalogue),
        store_products.fillna(DEFAULTS),
        "produto_id",
    )


def with_category(rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ``categoria`` by ``produto_id``, using the default category when it is unknown."""
    categories = conform_online_products(catalogue).select("produto_id", "categoria")
    return lookup(rows, categories, "produto_id").fillna(
        {"categoria": DEFAULTS["categoria"]}
    )
