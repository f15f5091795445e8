"""Helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from entreposto.sources.schemas import SCHEMAS
from entreposto.statements import build_statement
from entreposto.warehouse.model import MODEL, Table
from entreposto.warehouse.quarantine import QUARANTINE
from entreposto.warehouse.store import Warehouse


def create_df(spark: SparkSession, ddl: str, data: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a null-safe order that ignores floating-point rounding errors."""

    def sort_key(row: tuple) -> list[tuple]:
        values = (
            round(value, 6) if isinstance(value, float) else value for value in row
        )
        return [(value is not None, value) for value in values]

    return sorted(map(tuple, records), key=sort_key)


def rows(table: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(table.select(*columns or "*").collect())


def collect_tables(warehouse: Warehouse, *tables: Table) -> dict[str, list[tuple]]:
    """Collect rows by table name, defaulting to the model and quarantine tables."""
    return {
        table.name: rows(warehouse.read(table))
        for table in tables or (*MODEL, QUARANTINE)
    }


def get_query_plan(table: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        table.explain("formatted")
    return output.getvalue()


def measure_shuffle_bytes(table: DataFrame) -> int:
    """Execute ``table`` with automatic broadcast joins disabled and return the bytes shuffled."""

    def sum_bytes(node: Any) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_bytes(node.children().apply(i)) for i in range(node.children().size())
        )

    with configured(table.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.collect()
    return sum_bytes(table._jdf.queryExecution().executedPlan())


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def connect_duckdb(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        conn.execute(f"CREATE TABLE {name} AS FROM '{source_dir}/{name}.parquet'")
    return conn


def run_reference_sql(
    conn: duckdb.DuckDBPyConnection, name: str, projection: str = "*"
) -> list[tuple]:
    return sort_rows(
        conn.execute(f"SELECT {projection} FROM ({build_statement(name)})").fetchall()
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, comparing floats with a relative tolerance."""
    for actual_row, expected_row in zip(actual, expected):
        approx_row = [
            pytest.approx(v, rel=1e-9) if type(v) is float else v for v in expected_row
        ]
        assert list(actual_row) == approx_row, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows and not {len(expected)}"


def assert_matches_reference_sql(
    table: DataFrame, conn: duckdb.DuckDBPyConnection, name: str
) -> None:
    """Assert that ``table`` has the same schema and rows as the reference SQL for ``name``."""
    expected = conn.sql(build_statement(name))
    type_mapping = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}
    type_mapping["bigint[]"] = "array<bigint>"
    types = [
        type_mapping.get(dtype, dtype)
        for dtype in map(str.lower, map(str, expected.types))
    ]
    assert table.dtypes == list(
        zip(expected.columns, types)
    ), f"{table.dtypes} is not {types}"
    assert_same_rows(rows(table), sort_rows(expected.fetchall()))
