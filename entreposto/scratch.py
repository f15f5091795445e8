"""Materialize intermediate tables in shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from entreposto.filesystem import Folder

# Spark's default value for spark.local.dir.
_SPARK_LOCAL_DIR = "/tmp"

_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else another that Spark's settings name.

    A session without separate executors has Spark's own scratch folder. A cluster has its warehouse
    folder, unless that is a local one, which its executors would each have a copy of.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return spark.conf.get("spark.local.dir", _SPARK_LOCAL_DIR).split(",")[0]
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir", "")
    if urlparse(warehouse_dir).scheme not in ("", "file") or sc.master.startswith(
        "local-cluster"
    ):
        return warehouse_dir
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


@cache
def _create_application_folder(spark: SparkSession, parent: str) -> str:
    return Folder(spark, parent).make_for_application(f"entreposto-{uuid.uuid4().hex}")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, scoped to the application's lifetime."""
    return f"{_create_application_folder(spark, get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the ``with`` block on exit instead of at application shutdown.

    Use this when all results are written to a warehouse, so repeated runs do not fill the disk.
    """
    app_folder = Folder(
        spark, _create_application_folder(spark, get_shared_folder(spark))
    )
    with app_folder.temporary(f"steps-{uuid.uuid4().hex}") as folder:
        token = _steps_folder.set(folder)
        try:
            yield
        finally:
            _steps_folder.reset(token)


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write Parquet to a new folder without a ``_SUCCESS`` marker, as callers track success."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(path, partitionBy=list(partition_by) or None)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so that it is computed only once.

    This truncates the lineage like a reliable checkpoint. Parquet also enables downstream column
    pruning and gives the planner accurate size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    folder = _steps_folder.get()
    path = (
        f"{folder}/{uuid.uuid4().hex}" if folder else make_scratch_path(spark, "step")
    )
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)
