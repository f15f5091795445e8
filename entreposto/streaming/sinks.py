"""Tables written by Spark's exactly-once file sink to a warehouse's ``fluxos`` folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, unix_millis
from pyspark.sql.types import StructType

from entreposto.operators.frames import create_empty_df
from entreposto.operators.survivorship import get_last_per_key
from entreposto.warehouse.store import Warehouse

BATCH_TIME = "micro_batch"


@dataclass(frozen=True)
class Sink:
    """The output table of a streaming query, with upsert semantics if ``key`` is set."""

    name: str
    schema: str
    key: tuple[str, ...] = ()

    @property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def fill(self, warehouse: Warehouse, stream: DataFrame) -> None:
        """Run ``stream`` from its checkpoint until all available data is written."""
        # In a stream, current_timestamp() is the micro-batch timestamp and is stable on replay.
        batch_time = unix_millis(current_timestamp()).alias(BATCH_TIME)
        (
            stream.select(*self.fields.names, batch_time)
            .writeStream.option(
                "checkpointLocation", warehouse.folder / self._path("checkpoint")
            )
            .trigger(availableNow=True)
            .start(self._rows(warehouse), "parquet")
            .awaitTermination()
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the table's current snapshot, which is empty if its stream has never run."""
        changelog = self.changes(warehouse)
        snapshot = (
            get_last_per_key(changelog, self.key, col(BATCH_TIME))
            if self.key
            else changelog
        )
        return snapshot.select(*self.fields.names)

    def changes(self, warehouse: Warehouse) -> DataFrame:
        """Return every written row with its micro-batch timestamp."""
        schema = f"{self.schema}, {BATCH_TIME} bigint"
        if not warehouse.folder.contains(self._path("rows")):
            return create_empty_df(warehouse.spark, schema)
        return warehouse.spark.read.schema(schema).parquet(self._rows(warehouse))

    def stream(self, warehouse: Warehouse) -> DataFrame:
        """Read the sink's output as a stream for a downstream query."""
        return warehouse.spark.readStream.schema(self.schema).parquet(
            self._rows(warehouse)
        )

    def _rows(self, warehouse: Warehouse) -> str:
        return warehouse.folder / self._path("rows")

    def _path(self, subfolder: str) -> str:
        return f"fluxos/{self.name}/{subfolder}"
