"""Deduplicate store sales that were exported more than once."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from entreposto.operators.joins import lookup
from entreposto.operators.survivorship import with_first_occurrence
from entreposto.scratch import materialize
from entreposto.sources.schemas import STORE_FIELDS


class DeduplicationResult(NamedTuple):
    kept: DataFrame
    repeats: DataFrame


def content_digest() -> Column:
    """Return the SHA-256 of a store row's raw fields. Nulls and empty strings hash differently."""
    return unhex(sha2(to_json(struct(*STORE_FIELDS)), 256))


def deduplicate_store_sales(store_sales: DataFrame) -> DeduplicationResult:
    """Keep each sale's first row and classify each duplicate as a ``copy`` or ``conflict``.

    Duplicates are detected on ids alone. Wide rows are joined only on the unique line number.
    """
    ids = store_sales.select("linha", "vendas_id").dropna()
    duplicates = materialize(
        with_first_occurrence(ids, "vendas_id", "linha", "linha_mantida").dropna()
    )
    both_lines = explode(array("linha", "linha_mantida"))
    lines_to_compare = duplicates.select(both_lines.alias("linha")).distinct()
    digests = store_sales.join(lines_to_compare, "linha", "left_semi").select(
        "linha", content_digest()
    )
    digest_pairs = lookup(
        duplicates.join(digests.toDF("linha", "_later"), "linha"),
        digests.toDF("linha_mantida", "_first"),
        "linha_mantida",
    )
    duplicate_type = when(col("_later") == col("_first"), "copy").otherwise("conflict")
    return DeduplicationResult(
        store_sales.join(duplicates, "linha", "left_anti"),
        digest_pairs.select(
            "linha", "vendas_id", "linha_mantida", duplicate_type.alias("tipo")
        ),
    )
