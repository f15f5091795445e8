"""Gapless surrogate keys, assigned in parallel."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from entreposto.scratch import materialize

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_INDEX_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    last: int


def number_rows(
    rows: DataFrame,
    order: Sequence[str],
    output_col: str,
    *,
    after: int = 0,
    where: Column | None = None,
) -> NumberedRows:
    """Add ``output_col``, numbering rows from ``after + 1`` by ``order``, which must be unique.

    Rows that do not satisfy ``where`` are kept with a null number. The rows are globally sorted and
    materialized so that their positions are stable. Only one count per partition is collected, to
    compute the offsets that convert positions to row numbers.
    """
    is_selected = lit(True) if where is None else where
    sorted_rows = rows.withColumn("_chosen", is_selected).orderBy(
        desc("_chosen"), *order
    )
    row_id = when(col("_chosen"), monotonically_increasing_id())
    indexed = materialize(sorted_rows.withColumn(output_col, row_id).drop("_chosen"))

    partition_id = shiftright(output_col, _INDEX_BITS).cast("int")
    sizes = dict(
        indexed.filter(col(output_col).isNotNull())
        .groupBy(partition_id)
        .count()
        .collect()
    )
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=-1) + 1))
    offsets = list(accumulate(ordered_sizes, initial=after))

    offset = get(from_json(lit(str(offsets)), "array<bigint>"), partition_id)
    index = col(output_col).bitwiseAND((1 << _INDEX_BITS) - 1)
    return NumberedRows(indexed.withColumn(output_col, offset + index + 1), offsets[-1])
