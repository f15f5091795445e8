"""Normalization of manually entered district names against the geography table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    max_by,
    when,
)

from entreposto.functions.strings import normalize_text

UNKNOWN = "Desconhecido"


def _district_key(name: Column) -> Column:
    return concat(lit("district:"), name)


def _municipality_key(name: Column) -> Column:
    return concat(lit("municipality:"), name)


def normalize_districts(rows: DataFrame, geography: DataFrame) -> DataFrame:
    """Replace ``distrito`` with its canonical name, or null if there is no match.

    Matches on the district name first, ignoring case and padding, then falls back to an exact match
    on ``concelho``. For duplicates in ``geography``, the later entry takes precedence. The added
    ``metodo`` column records the match method: ``district``, ``municipality`` or ``none``.
    """
    lookup_keys = array(
        _district_key(lower("distrito")), _municipality_key(col("concelho"))
    )
    district_lookup = (
        geography.select(explode(lookup_keys).alias("place"), "distrito", "ordem")
        .groupBy("place")
        .agg(max_by("distrito", "ordem"))
    )
    join_keys = {
        "_by_name": _district_key(normalize_text(col("distrito"))),
        "_by_municipality": _municipality_key(col("concelho")),
    }
    for match_col, join_key in join_keys.items():
        rows = rows.join(
            district_lookup.toDF("_place", match_col), join_key == col("_place"), "left"
        )
        rows = rows.drop("_place")
    method = (
        when(col("_by_name").isNotNull(), "district")
        .when(col("_by_municipality").isNotNull(), "municipality")
        .otherwise("none")
    )
    return rows.withColumns({"distrito": coalesce(*join_keys), "metodo": method}).drop(
        *join_keys
    )
