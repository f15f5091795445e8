"""Running totals of a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from entreposto.streaming.sinks import Sink
from entreposto.streaming.state import RunningAggregate
from entreposto.warehouse.store import Warehouse


def maintain_running_totals(
    warehouse: Warehouse, sink: Sink, stream_df: DataFrame, *bucket_cols: Column | str
) -> None:
    """Sum the sink's non-key columns by key. Each micro-batch reads only the buckets it updates."""
    agg_functions = {name: "sum" for name in sink.fields.names if name not in sink.key}
    sink.fill(
        warehouse,
        RunningAggregate(sink.key, agg_functions).updates(
            stream_df.to(sink.fields), *bucket_cols
        ),
    )
