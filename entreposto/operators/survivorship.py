"""Deduplication and survivorship rules for records of the same entity."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct, when

from entreposto.operators.joins import lookup, get_new_rows


def first_non_null(col_name: str, order_by: Column) -> Column:
    """Aggregate ``col_name`` to its first non-null value, ordered by ``order_by``."""
    return min_by(col_name, when(col(col_name).isNotNull(), order_by)).alias(col_name)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(df, keys, lambda row: min_by(row, order_by))


def get_last_per_key(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Return the last row per key."""
    return _deduplicate_by_key(df, keys, lambda row: max_by(row, order_by))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys).agg(agg_func(payload).alias("_row")).select(*keys, "_row.*")
    )


def with_first_occurrence(
    df: DataFrame, key: str, order_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the key's first ``order_col`` value, set only on later duplicates."""
    duplicate_keys = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(order_col).alias(output_col), count("*").alias("_rows"))
        .filter(col("_rows") > 1)
        .drop("_rows")
    )
    first_occurrence = when(col(output_col) < col(order_col), col(output_col))
    return lookup(df, duplicate_keys, key).withColumn(output_col, first_occurrence)


def merge_with_precedence(
    preferred: DataFrame, fallback: DataFrame, key: str
) -> DataFrame:
    """Union ``preferred`` with ``fallback`` rows whose key it lacks. Fields are never coalesced."""
    return preferred.unionByName(get_new_rows(fallback, preferred, key))


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_col``.

    Spark applies the limit before and after the shuffle, so large groups are not shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
