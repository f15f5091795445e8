"""Versioned Parquet tables that stay consistent across job failures and retries.

Each write goes to its own directory, ``<table>/versao=<n>/lote=<batch>``, and is committed by
creating an empty marker file there. Nothing is overwritten or deleted, so this is also safe on
object stores. Only one application may write to a warehouse at a time; its threads lock per table.
"""

from __future__ import annotations

import logging
import re
import threading
import uuid
from collections.abc import Callable, Collection
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from entreposto.concurrency import run_concurrently
from entreposto.filesystem import Folder
from entreposto.functions.dates import date_literal
from entreposto.operators.frames import create_empty_df, union_by_name
from entreposto.operators.joins import get_new_rows
from entreposto.operators.survivorship import get_last_per_key
from entreposto.scratch import make_scratch_path, write_parquet
from entreposto.warehouse.model import Table

log = logging.getLogger(__name__)

_APPENDED = "_DONE_APPEND"
_UPSERTED = "_DONE_UPSERT"
_REPLACED = "_DONE_REPLACE"
_VERSION = "versao"
_YEAR = "ano"
_REMOVED = "removido"
_UNNAMED, _CATCH_UP = "avulso", "repescagem"

# Upserts are merged on read. A table is compacted once this many have accumulated.
MAX_OPEN_UPSERTS = 16


def make_backfill_batch_name(day: date) -> str:
    """Return a unique backfill batch name. Backfills do not advance a source's high-water mark."""
    return f"{_CATCH_UP}.{day}.{uuid.uuid4().hex[:8]}"


class _Write(NamedTuple):
    version: int
    batch: str
    kind: str

    @property
    def folder(self) -> str:
        return f"{_VERSION}={self.version}/lote={self.batch}"


class PendingWrite(NamedTuple):
    """A staged write whose rows are invisible to readers until ``commit`` is called."""

    rows: DataFrame
    commit: Callable[[], None]


class Warehouse:
    """The tables stored under ``root``, which defaults to a new application-scoped temp directory.

    Writes accept an optional ``batch`` name. Each name is committed at most once per table, so
    rerunning a job or a streaming micro-batch is idempotent.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, root or make_scratch_path(spark, "warehouse"))
        self._locks: dict[str, threading.RLock] = {}

    def create(self, *tables: Table) -> None:
        """Write a schema-only file for each missing table, so any Parquet reader can open it."""

        def write_empty_table(table: Table) -> None:
            partitions = [f"{name}=0" for name in _get_partition_columns(table)]
            path = "/".join([table.name, _Write(0, "vazio", "").folder, *partitions])
            empty_df = create_empty_df(self.spark, table.schema).drop(
                *table.partition_by
            )
            write_parquet(empty_df, self.folder / path)

        missing_tables = [
            table for table in tables if not self.folder.contains(table.name)
        ]
        run_concurrently(
            self.spark, *(partial(write_empty_table, table) for table in missing_tables)
        )

    def batches(self, table: Table) -> list[str]:
        """Return the batch names of the table's committed writes, oldest first."""
        return [write.batch for write in self._writes(table)]

    def versions(self, table: Table) -> set[int]:
        """Return the version numbers of the table's committed appends and upserts."""
        return {
            write.version for write in self._writes(table) if write.kind != _REPLACED
        }

    def has_partition(self, table: Table, **partition_spec: object) -> bool:
        """Return whether any rows were ever committed to the given partition."""
        return bool(self._subfolders(table, partition_spec))

    def read(self, table: Table, since: date | None = None) -> DataFrame:
        """Read the table (empty if never written). ``since`` filters by date, pruning by year."""
        live_writes = self._live_writes(table)
        df = self._scan(
            table, [write for write in live_writes if write.kind != _UPSERTED]
        )
        if upserts := [write for write in live_writes if write.kind == _UPSERTED]:
            df = _apply_changes(df, self._scan(table, upserts), table.key)
        if since is not None:
            df = df.filter(col(_YEAR) >= since.year)
            df = df.filter(col(table.dated_by) >= date_literal(since))
        return df.selectExpr(*table.columns)

    def read_batch(self, table: Table, batch: str) -> DataFrame:
        """Read the rows written by the named batch."""
        df = self._scan(
            table, [write for write in self._writes(table) if write.batch == batch]
        )
        return df.filter(isnull(_REMOVED)).selectExpr(*table.columns)

    def read_changes(self, table: Table, versions: Collection[int]) -> DataFrame:
        """Read the net changes in ``versions``, with ``removido`` set to true for deleted keys."""
        writes = [write for write in self._writes(table) if write.version in versions]
        df = self._scan(table, writes)
        if any(write.kind == _UPSERTED for write in writes):
            df = get_last_per_key(df, table.key, col(_VERSION))
        return df.select(*table.columns, isnotnull(_REMOVED).alias(_REMOVED))

    def last_key(self, table: Table, key_col: str) -> int:
        """Return the highest surrogate key, or 0. Keys only increase, so the latest rows hold it."""
        for write in reversed(self._live_writes(table)):
            if max_key := self._scan(table, [write]).agg(F.max(key_col)).first()[0]:
                return max_key
        return 0

    def latest_date(
        self, table: Table, before: date, **partition_spec: object
    ) -> date | None:
        """Return a partition's latest date earlier than ``before``, scanning years newest first.

        The upper bound prevents future-dated rows from advancing the table's high-water mark.
        Batches named by :func:`make_backfill_batch_name` are also excluded.
        """
        years = set(
            map(_number, self._subfolders(table, {**partition_spec, _YEAR: "[1-9]*"}))
        )
        regular_appends = [
            write
            for write in self._writes(table)
            if write.kind == _APPENDED and not write.batch.startswith(_CATCH_UP)
        ]
        for year in sorted(
            (year for year in years if year <= before.year), reverse=True
        ):
            df = self._scan(table, regular_appends).filter(col(_YEAR) == year)
            df = df.filter(col(table.dated_by) < before)
            for name, value in partition_spec.items():
                df = df.filter(col(name) == value)
            if max_date := df.agg(F.max(table.dated_by)).first()[0]:
                return max_date
        return None

    def register_views(self, *tables: Table) -> None:
        """Register the current snapshot of each table as a temporary view for ``spark.sql``."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def append(self, table: Table, rows: DataFrame, batch: str | None = None) -> None:
        self._commit(
            table, self._write(table, _conform_to_schema(table, rows), batch, _APPENDED)
        )

    def prepare(
        self, table: Table, rows: DataFrame, batch: str | None = None
    ) -> PendingWrite:
        """Stage an :meth:`append` so that the rows can be validated before they are committed."""
        write = self._write(table, _conform_to_schema(table, rows), batch, _APPENDED)
        staged_df = self._scan(table, [write] if write else []).selectExpr(
            *table.columns
        )
        return PendingWrite(staged_df, partial(self._commit, table, write))

    def insert_new(
        self,
        table: Table,
        rows: DataFrame,
        batch: str | None = None,
        key_filter: Column | None = None,
    ) -> None:
        """Insert the rows whose key is not in the table yet. Existing rows are never updated.

        ``key_filter`` prunes the scan of existing rows and must match every key in ``rows``.
        """
        with self._turn(table):
            if self.batches(table):
                existing_df = self.read(table)
                rows = get_new_rows(
                    rows,
                    (
                        existing_df
                        if key_filter is None
                        else existing_df.filter(key_filter)
                    ),
                    table.key,
                )
            self.append(table, rows, batch)

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        batch: str | None = None,
        remove: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` by key and delete the rows whose keys are in ``remove``.

        Only the changes are written. They are merged on read until :meth:`compact` is run.
        """
        live_writes = self._live_writes(table)
        if not live_writes:
            self.append(table, rows, batch)
            return
        if sum(write.kind == _UPSERTED for write in live_writes) >= MAX_OPEN_UPSERTS:
            self.compact(table)
        changes_df = _conform_to_schema(table, rows)
        if remove is not None:
            changes_df = union_by_name(
                [changes_df, remove.select(*table.key, lit(True).alias(_REMOVED))]
            )
        self._commit(table, self._write(table, changes_df, batch, _UPSERTED))

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``. Readers see the old rows until the commit."""
        self._commit(
            table, self._write(table, _conform_to_schema(table, rows), None, _REPLACED)
        )

    def compact(self, table: Table) -> None:
        """Rewrite the table into well-sized files, with all changes applied."""
        self.replace(table, self.read(table).hint("rebalance"))

    def _turn(self, table: Table) -> threading.RLock:
        return self._locks.setdefault(table.name, threading.RLock())

    def _next_version(self, table: Table) -> int:
        """Reserve a version. Uncommitted writes keep theirs, so retries never see partial output."""
        with self._turn(table):
            version_dirs = self.folder.glob(f"{table.name}/{_VERSION}=*")
            version = max(map(_number, version_dirs), default=0) + 1
            self.folder.make(f"{table.name}/{_VERSION}={version}")
        return version

    def _writes(self, table: Table) -> list[_Write]:
        markers = self.folder.glob(f"{table.name}/{_VERSION}=*/lote=*/_DONE_*")
        parts = (re.split("[/=]", marker) for marker in markers)
        return sorted(
            _Write(int(version), batch, kind) for _, _, version, _, batch, kind in parts
        )

    def _live_writes(self, table: Table) -> list[_Write]:
        writes = self._writes(table)
        base_version = max(
            (write.version for write in writes if write.kind == _REPLACED), default=0
        )
        return [write for write in writes if write.version >= base_version]

    def _subfolders(self, table: Table, partition_spec: dict[str, object]) -> list[str]:
        """List the committed partition directories matching a glob for each partition column."""
        committed_prefixes = tuple(
            f"{table.name}/{write.folder}/" for write in self._writes(table)
        )
        partition_glob = "/".join(
            f"{name}={partition_spec[name]}" for name in _get_partition_columns(table)
        )
        paths = self.folder.glob(f"{table.name}/{_VERSION}=*/lote=*/{partition_glob}")
        return [path for path in paths if path.startswith(committed_prefixes)]

    def _scan(self, table: Table, writes: list[_Write]) -> DataFrame:
        schema = f"{table.schema}, {_REMOVED} boolean, {_VERSION} bigint"
        if table.dated_by:
            schema += f", {_YEAR} int"
        if not writes:
            return create_empty_df(self.spark, schema)
        base_path = self.folder / table.name
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{write.folder}" for write in writes))

    def _write(
        self, table: Table, rows: DataFrame, batch: str | None, kind: str
    ) -> _Write | None:
        """Write the data files, unless the batch is already committed to the table."""
        if batch is not None and not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError(
                f"A batch name may hold letters, digits, '_', '.' and '-': {batch!r}"
            )
        if batch and batch in self.batches(table):
            log.info("%s already has batch %s", table.name, batch)
            return None
        write = _Write(self._next_version(table), batch or _UNNAMED, kind)
        if table.dated_by:
            rows = rows.withColumn(_YEAR, F.year(table.dated_by))
        path = self.folder / f"{table.name}/{write.folder}"
        write_parquet(rows, path, *_get_partition_columns(table))
        return write

    def _commit(self, table: Table, write: _Write | None) -> None:
        if write:
            self.folder.touch(f"{table.name}/{write.folder}/{write.kind}")
            log.info("Committed %s/%s", table.name, write.folder)


def _number(partition_folder: str) -> int:
    return int(partition_folder.rpartition("=")[2])


def _get_partition_columns(table: Table) -> list[str]:
    return [*table.partition_by, *([_YEAR] if table.dated_by else [])]


def _conform_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    return rows.selectExpr(*table.columns).to(table.fields)


def _apply_changes(
    rows: DataFrame, changes_df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Merge the latest change for each key into ``rows``. Only ``changes_df`` is aggregated."""
    latest_df = get_last_per_key(changes_df, key, col(_VERSION))
    changed_keys_df = changes_df.select(
        *(col(name).alias(f"_new_{name}") for name in [*key, _VERSION])
    )
    join_conditions = [col(name).eqNullSafe(col(f"_new_{name}")) for name in key]
    join_conditions.append(col(_VERSION) < col(f"_new_{_VERSION}"))
    unchanged_df = rows.join(changed_keys_df, join_conditions, "left_anti")
    return union_by_name([unchanged_df, latest_df.filter(isnull(_REMOVED))])
