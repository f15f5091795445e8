"""Skew-resistant joins, for data where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    greatest,
    last,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

# Maximum size of the :func:`prefilter_by_key` bitmap in 64-bit words, regardless of key count.
BITMAP_WORDS = 1 << 19


class PrefilterResult(NamedTuple):
    """Rows that may have a match (``candidates``) and rows that definitely do not (``others``)."""

    candidates: DataFrame
    others: DataFrame


def _as_key_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _forget_partitioning(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.withColumns({key: greatest(key, key) for key in keys})


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``table`` with one or few rows per key.

    Spark broadcasts the table if its runtime size allows, and otherwise splits skewed partitions.
    However, AQE only splits them if the join does not share its shuffles with an upstream or
    downstream aggregation. Wrapping the join keys in an identity expression hides the partitioning
    from the planner, which keeps those shuffles separate.
    """
    keys = _as_key_list(on)
    return _forget_partitioning(
        rows.join(_forget_partitioning(table, keys), keys, how), keys
    )


def with_match_flag(
    rows: DataFrame, table: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's key is in ``table``, whose keys must be unique."""
    joined = lookup(rows, table.select(on, lit(True).alias(flag_col)), on)
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def get_new_rows(
    rows: DataFrame, existing: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``, using a null-safe anti join."""
    keys = _as_key_list(on)
    existing_keys = existing.select(*(col(key).alias(f"_stored_{key}") for key in keys))
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(f"_stored_{key}")) for key in keys)
    )
    return rows.join(existing_keys, join_condition, "left_anti")


def prefilter_by_key(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    num_words: int = BITMAP_WORDS,
) -> PrefilterResult:
    """Split ``rows``, without shuffling them, by whether their key may be in ``table``.

    Use this before a join that matches a small share of the rows, but too many to broadcast their
    keys. The keys are hashed into a bounded bitmap (a single-hash Bloom filter), which is
    broadcast. False positives increase as it fills, but there are no false negatives. Rows with
    equal keys go to the same output, and key comparison is null-safe.
    """
    key_schema = rows.select(*_as_key_list(on)).schema

    def hash_to_bitmap(*keys: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(*keys)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
        )
        return pmod(shiftright(key_hash, 6), num_words), bit_mask

    word_index, bit_mask = hash_to_bitmap(
        *(col(field.name).try_cast(field.dataType) for field in key_schema)
    )
    bitmap = broadcast(
        table.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    word_index, bit_mask = hash_to_bitmap(*map(col, key_schema.names))
    is_set = (word_index == bitmap["_word"]) & (
        bit_mask.bitwiseAND(bitmap["_bits"]) != 0
    )
    return PrefilterResult(
        rows.join(bitmap, is_set, "left_semi"), rows.join(bitmap, is_set, "left_anti")
    )


def within_range_of(rows: DataFrame, key: str) -> Column:
    """Build a predicate that ``key`` lies between its minimum and maximum in ``rows``.

    The bounds are literals. When keys increase over time, this lets the scan of a large table skip
    all but its recent files before it is joined to an incremental batch.
    """
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    return col(key).between(lit(min_key), lit(max_key))


def as_of_join(
    rows: DataFrame, events: DataFrame, on: str | Sequence[str], date_col: str
) -> DataFrame:
    """Join each row to the latest event for its key on or before its ``date_col``.

    ``events`` must have at most one row per key and date. The requested dates are merged into each
    key's timeline and forward-filled, so rows are never joined to all of a key's events. Timeline
    length is bounded by the number of dates, even for a hot key.
    """
    keys = _as_key_list(on)
    join_cols = [*keys, date_col]
    value_cols = [name for name in events.columns if name not in join_cols]
    timeline = events.select(
        *join_cols, lit(False).alias("_asked"), struct(*value_cols).alias("_event")
    ).unionByName(
        rows.select(*join_cols).dropna().distinct().withColumn("_asked", lit(True)),
        allowMissingColumns=True,
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_events = (
        timeline.withColumn(
            "_event", last("_event", ignorenulls=True).over(running_window)
        )
        .filter(col("_asked") & col("_event").isNotNull())
        .select(*join_cols, "_event.*")
    )
    return lookup(rows, latest_events, join_cols)
