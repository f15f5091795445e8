"""File stream sources for tables that are delivered incrementally."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list

from entreposto.scratch import temporary_steps
from entreposto.sources.schemas import SCHEMAS
from entreposto.streaming.sinks import BATCH_TIME, Sink
from entreposto.warehouse.model import Table
from entreposto.warehouse.store import Warehouse

# Limit the batch size because Spark does not split skewed join partitions in streaming queries.
BYTES_PER_BATCH = 1 << 30

_BATCH_PREFIX = "fluxo-"


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source for the Parquet files that arrive in ``<folder>/<table>``."""

    spark: SparkSession
    folder: str
    table: str
    files_per_batch: int | None = None

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        return reader.parquet(f"{self.folder}/{self.table}")

    def load_into(
        self,
        warehouse: Warehouse,
        target: Table,
        load_batch: Callable[[DataFrame, str], None],
    ) -> None:
        """Call ``load_batch(df, batch_name)`` on each micro-batch not yet committed to ``target``.

        Use this for logic that a streaming query cannot express, such as gapless keys. The stream
        only records a manifest of each batch's files, which are then read in place. ``load_batch``
        must commit ``target`` last, under the batch name. Unlike ``foreachBatch``, this needs no
        callback port.
        """
        manifest = Sink(f"{target.name}_ficheiros", "path string")
        first_rows = self.stream().filter("_metadata.row_index = 0")
        manifest.fill(warehouse, first_rows.selectExpr("_metadata.file_path AS path"))

        committed = [
            name for name in warehouse.batches(target) if name.startswith(_BATCH_PREFIX)
        ]
        last_batch_time = (
            int(committed[-1].removeprefix(_BATCH_PREFIX)) if committed else 0
        )
        pending = manifest.changes(warehouse).filter(col(BATCH_TIME) > last_batch_time)
        for batch_time, uris in sorted(
            pending.groupBy(BATCH_TIME).agg(collect_list("path")).collect()
        ):
            paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris)
            batch_df = self.spark.read.schema(SCHEMAS[self.table]).parquet(*paths)
            with temporary_steps(self.spark):
                load_batch(batch_df, f"{_BATCH_PREFIX}{batch_time}")
