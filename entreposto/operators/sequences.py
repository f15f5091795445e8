"""Skew-resistant window operations over each key's ordered rows.

A window partitioned only by key sorts all of a hot key's rows in one task. Here the order column,
an integer that is unique within a key, is split into blocks. One window runs within each key's
``block``, and a second propagates values across blocks using one or two rows from each.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    from_json,
    get,
    last,
    lit,
    percentile_approx,
    struct,
    when,
)

BLOCK_ROWS = 1 << 16
MAX_BLOCKS = 1 << 13


def order_blocks(df: DataFrame, order_col: str, block_rows: int = BLOCK_ROWS) -> Column:
    """Return a block index increasing with ``order_col``. Uses quantiles, so ids may be sparse."""
    num_blocks = min(MAX_BLOCKS, math.ceil(df.count() / block_rows))
    if num_blocks < 2:
        return lit(0)
    fractions = expr(
        f"array({', '.join(f'{i / num_blocks}D' for i in range(1, num_blocks))})"
    )
    quantiles = df.agg(percentile_approx(order_col, fractions, 4 * num_blocks)).first()[
        0
    ]
    bounds = from_json(lit(str(quantiles)), "array<bigint>")

    def bisect(block: Column, step: Column) -> Column:
        return block + when(
            get(bounds, block + step - 1) < col(order_col), step
        ).otherwise(0)

    steps = [1 << bit for bit in reversed(range(num_blocks.bit_length()))]
    return aggregate(lit(steps), lit(0), bisect)


def link_rows(
    df: DataFrame, key: str, order_col: str, block: Column, *fill_cols: str
) -> DataFrame:
    """Link each key's rows with ``_back`` and ``_ahead`` pointers holding ``order_col`` values.

    The pointers reach the key's first or last row in at most two hops; that row points to itself.
    Nulls in ``fill_cols`` are forward-filled, looking no further back than the row that ``_back``
    references. Rows with a null key are not linked to any other row.
    """
    position = col(order_col)
    is_null_key = col(key).isNull()
    block = when(is_null_key, position).otherwise(block)
    is_interior = (position > col("_back")) & (position < col("_ahead"))
    df = df.withColumns({"_back": position, "_ahead": position})
    # The second pass puts the first and last rows of all the key's blocks in one window.
    for partition in (block, when(is_null_key | is_interior, block)):
        window = Window.partitionBy(key, partition).orderBy(order_col)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        df = df.withColumns(
            {
                "_back": F.min("_back").over(running_window),
                "_ahead": F.max("_ahead").over(full_window),
                **{
                    name: last(name, ignorenulls=True).over(running_window)
                    for name in fill_cols
                },
            }
        )
    return df


def with_last_preceding_value(
    df: DataFrame,
    key: str,
    order_col: str,
    block: Column,
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add ``output_col``: the last non-null ``value`` in prior rows with the same non-null key."""
    ordered_value = when(value.isNotNull(), struct(order_col, value.alias("value")))
    df = _with_preceding_aggregates(df, key, order_col, block, ordered_value, F.max)
    return df.withColumn(output_col, coalesce("_inside", "_before")["value"]).drop(
        *_PARTIAL_AGGREGATE_COLUMNS
    )


def with_preceding_sum(
    df: DataFrame,
    key: str,
    order_col: str,
    block: Column,
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add ``output_col``: the sum of ``value`` over prior rows with the same non-null key."""
    df = _with_preceding_aggregates(df, key, order_col, block, value, F.sum)
    in_block_sum, block_offset = (
        coalesce(name, lit(0)) for name in _PARTIAL_AGGREGATE_COLUMNS
    )
    return df.withColumn(output_col, in_block_sum + block_offset).drop(
        *_PARTIAL_AGGREGATE_COLUMNS
    )


_PARTIAL_AGGREGATE_COLUMNS = "_inside", "_before"


def _with_preceding_aggregates(
    df: DataFrame,
    key: str,
    order_col: str,
    block: Column,
    value: Column,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Aggregate ``value`` over a block's prior rows (``_inside``) and prior blocks (``_before``)."""

    def aggregate_preceding(order_by: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_by)
        return agg_func("_value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    blocks = df.withColumns({"_block": block, "_value": value})
    prefix_aggregates = (
        blocks.groupBy(key, "_block")
        .agg(agg_func("_value").alias("_value"))
        .select(key, "_block", aggregate_preceding("_block", key).alias("_before"))
    )
    return (
        blocks.join(prefix_aggregates, [key, "_block"])
        .withColumn("_inside", aggregate_preceding(order_col, key, "_block"))
        .drop("_block", "_value")
    )
