"""Sequential processing of ordered rows in bounded, range-partitioned slices.

Iterative joins resolve a dependency chain one link per pass. A task resolves all the links within
its slice in a single pass, so joins are only needed for links that cross slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ROWS_PER_SLICE = 500_000


def get_slice_count(df: DataFrame, rows_per_slice: int) -> int:
    return max(1, math.ceil(df.count() / rows_per_slice))


def map_slices(
    df: DataFrame,
    num_slices: int,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Range-partition ``df`` by its first column and apply ``func`` to each sorted slice."""
    order_col = df.columns[0]

    def process_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield from func(
                pa.Table.from_batches(buffered).sort_by(order_col)
            ).to_batches()

    partitioned = (
        df.repartitionByRange(num_slices, order_col)
        if num_slices > 1
        else df.repartition(1)
    )
    return partitioned.mapInArrow(process_slice, schema)
