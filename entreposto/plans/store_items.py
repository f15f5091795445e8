"""Explode the store export's parallel lists into one row per unit sold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
)

from entreposto.functions.lists import element_text, parse_list_elements
from entreposto.functions.numbers import integer_part, price
from entreposto.operators.frames import with_parsed
from entreposto.operators.screening import REASON, ValidationResult, validate_rows

SALE_LISTS = ("produtos_id", "produtos_preco")
UNEQUAL_LISTS = "CSV: Listas desiguais"

# Struct column with the raw sale and rejection reason, set on a rejected sale's placeholder item.
REJECTED_SALE = "_sale"


def with_parsed_lists(
    store_sales: DataFrame, list_columns: Sequence[str] = SALE_LISTS
) -> DataFrame:
    """Parse each list column into an array column named with a leading underscore."""
    return with_parsed(
        store_sales,
        **{f"_{name}": parse_list_elements(col(name)) for name in list_columns},
    )


def list_lengths_differ(list_columns: Sequence[str] = SALE_LISTS) -> Column:
    """Return whether the lists differ in length. Requires :func:`with_parsed_lists`."""
    lengths = [size(f"_{name}") for name in list_columns]
    return least(*lengths) != greatest(*lengths)


def lists_empty() -> Column:
    """Return whether the sale's product list is empty. Requires :func:`with_parsed_lists`."""
    return size("_produtos_id") == 0


def validate_lists(
    store_sales: DataFrame, list_columns: Sequence[str] = SALE_LISTS
) -> ValidationResult:
    """Parse the list columns and reject rows where their lengths differ."""
    return validate_rows(
        with_parsed_lists(store_sales, list_columns),
        {UNEQUAL_LISTS: list_lengths_differ(list_columns)},
    )


def explode_items(
    sales: ValidationResult,
    keep: Sequence[str],
    list_columns: Sequence[str] = SALE_LISTS,
) -> ValidationResult:
    """Explode ``sales`` into one row per list position. Requires :func:`with_parsed_lists`.

    Each row has the ``keep`` columns, a 1-based ``posicao``, typed ``produto_id`` and ``preco``,
    and a string column named after each additional list. A sale that is rejected or has empty
    lists yields one placeholder item of nulls, so it is not dropped.
    """
    zipped = when(isnull(REASON), arrays_zip(*(f"_{name}" for name in list_columns)))
    units = sales.rows.select(
        *keep,
        REASON,
        when(isnotnull(REASON), struct(*sales.own_columns)).alias(REJECTED_SALE),
        posexplode_outer(zipped).alias("_index", "_item"),
    )
    flattened = with_parsed(
        units, **{name: element_text(col(f"_item._{name}")) for name in list_columns}
    )
    typed = with_parsed(
        flattened,
        produto_id=integer_part(col("produtos_id")),
        preco=price(col("produtos_preco")),
    )
    position = coalesce(col("_index") + 1, lit(1)).alias("posicao")
    label_columns = [name for name in list_columns if name not in SALE_LISTS]
    validation_columns = REASON, REJECTED_SALE
    return ValidationResult(
        typed.select(
            *keep, position, "produto_id", "preco", *label_columns, *validation_columns
        )
    )


def get_rejected_sales(units: ValidationResult) -> ValidationResult:
    """Return the rejected sales preserved by :func:`explode_items`, without parsing them again."""
    return ValidationResult(
        units.rows.filter(isnotnull(REJECTED_SALE)).select(f"{REJECTED_SALE}.*")
    )
