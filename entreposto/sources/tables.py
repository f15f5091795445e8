"""Uniform access to a run's source tables, regardless of where they are stored."""

from __future__ import annotations

import threading
from collections.abc import Callable
from contextvars import Context
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from entreposto.filesystem import Folder
from entreposto.scratch import materialize
from entreposto.sources.columns import SHOP_TABLES, conform_to_schema
from entreposto.sources.schemas import SCHEMAS

# Tables that cost far more to parse than to shuffle, and their target input size per task.
_TEXT_TABLES = ("vendas_fisicas", "reviews")
_TEXT_BYTES_PER_TASK = 512 * 1024


class Sources:
    """Lazily opened source tables, accessed by name as in ``sources["clientes"]``.

    Tables that are ``live`` may change between reads, so a load materializes its extracts.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        live: bool = False,
    ) -> None:
        self.spark = spark
        self.live = live
        self._open_table = cache(open_table)
        self._turns = {name: threading.Lock() for name in SCHEMAS}

    def __getitem__(self, name: str) -> DataFrame:
        with self._turns[name]:
            # Use a fresh context because the cached table outlives the step that first requests it.
            return Context().run(self._open_table, name)

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str) -> Sources:
        """Create sources backed by ``<folder>/<name>.parquet``, each a file or a folder."""
        return cls(spark, partial(_read_parquet_table, spark, folder))

    def replacing(
        self, *, live: bool = False, **overrides: DataFrame | Callable[[], DataFrame]
    ) -> Sources:
        """Return a copy with some tables overridden, for example from files or a database.

        Pass a callable for a table that is expensive to open, so it is only opened on demand.
        """
        if unknown_tables := overrides.keys() - SCHEMAS.keys():
            raise ValueError(f"Not source tables: {', '.join(sorted(unknown_tables))}")

        def open_table(name: str) -> DataFrame:
            table = overrides[name] if name in overrides else self[name]
            return table() if callable(table) else table

        return Sources(self.spark, open_table, live or self.live)

    def settled(self, extract: DataFrame) -> DataFrame:
        """Materialize ``extract`` if the sources are live, so that reads are repeatable."""
        return materialize(extract) if self.live else extract

    def arrived_before(self, cutoff: date) -> Sources:
        """Return the sources as of the start of the ``cutoff`` date, for replaying a past load."""

        def open_table(name: str) -> DataFrame:
            df = self[name]
            return (
                df.filter(col("chegada") < lit(cutoff))
                if "chegada" in df.columns
                else df
            )

        return Sources(self.spark, open_table, self.live)


def _read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, repartitioning text tables by ID if they have too few files for the cores."""
    path = f"{folder}/{name}.parquet"
    if name in SHOP_TABLES:
        return conform_to_schema(spark.read.parquet(path), name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if name not in _TEXT_TABLES:
        return df
    stats = Folder(spark, folder).measure(f"{name}.parquet")
    num_tasks = min(
        spark.sparkContext.defaultParallelism, stats.size // _TEXT_BYTES_PER_TASK + 1
    )
    return (
        df.repartition(num_tasks, df.columns[0]) if num_tasks >= 2 * stats.files else df
    )
