"""Stateful streaming aggregations that emit every update in append mode, for file sinks.

Spark's built-in streaming aggregations only write to a file sink once a watermark finalizes them.
These emit updates immediately. Rows are pre-aggregated before the shuffle, reducing a hot key to
one row per task, and keys in the same bucket share a state entry, so their updates are vectorized.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_BUCKET, _TOUCHED = "_bucket", "_touched"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregation by ``key``. ``functions`` maps columns to ``sum``, ``max`` or ``last``.

    ``last`` sorts by the ``order`` columns and does not skip nulls. The optional ``forget`` hook
    prunes state that is no longer needed once emitted, and the optional ``condense`` hook merges a
    bucket's output into fewer rows.
    """

    key: Sequence[str]
    functions: Mapping[str, str]
    order: Sequence[str] = ()
    forget: Callable[[pa.Table], pa.Table] | None = None
    condense: Callable[[pa.Table], pa.Table] | None = None

    def updates(self, stream_df: DataFrame, *bucket_cols: Column | str) -> DataFrame:
        """Return a stream of updated aggregates for the keys in each micro-batch.

        ``bucket_cols`` must be derived from the key, with a bounded number of keys per bucket.
        """
        input_df = stream_df.select(*self.key, *self.functions)
        output_schema = input_df.schema.toNullable()
        return (
            input_df.withColumns({_TOUCHED: lit(True), _BUCKET: xxhash64(*bucket_cols)})
            .mapInArrow(self._pack, "bucket bigint, rows binary")
            .groupBy("bucket")
            .applyInPandasWithState(
                self._update,
                output_schema,
                "rows binary",
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )

    def _combine(self, *tables: pa.Table) -> pa.Table:
        table = pa.concat_tables(tables, promote_options="default")
        if self.order:
            table = table.sort_by([(name, "ascending") for name in self.order])
        group_cols = [_BUCKET, *self.key]
        agg_functions = {**self.functions, _TOUCHED: "max"}
        aggregations = [
            (name, function, pc.ScalarAggregateOptions(skip_nulls=function != "last"))
            for name, function in agg_functions.items()
        ]
        aggregated = table.group_by(group_cols, use_threads=False).aggregate(
            aggregations
        )
        return aggregated.rename_columns([*group_cols, *agg_functions])

    def _pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            table = self._combine(pa.table(batch)).sort_by(_BUCKET)
            buckets, offsets, sizes = np.unique(
                table[_BUCKET], return_index=True, return_counts=True
            )
            serialized = [_encode(table.slice(*span)) for span in zip(offsets, sizes)]
            yield pa.record_batch({"bucket": buckets, "rows": serialized})

    def _update(
        self, _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        acc = [_deserialize_state(state.get[0])] if state.exists else []
        for batch in batches:
            acc = [self._combine(*acc, *map(_deserialize_state, batch["rows"]))]
        (merged,) = acc
        new_state = merged.drop_columns(_TOUCHED)
        state.update((_encode(self.forget(new_state) if self.forget else new_state),))
        updated = new_state.filter(merged[_TOUCHED]).drop_columns(_BUCKET)
        output = self.condense(updated) if self.condense else updated
        # Use object dtype to preserve large nullable integers and timestamps outside pandas' range.
        yield output.to_pandas(integer_object_nulls=True, timestamp_as_object=True)


def _encode(table: pa.Table) -> bytes:
    buffer = pa.BufferOutputStream()
    with pa.ipc.new_stream(buffer, table.schema) as writer:
        writer.write_table(table)
    return buffer.getvalue().to_pybytes()


def _deserialize_state(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()
