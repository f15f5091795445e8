from __future__ import annotations

import os
import shutil
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from entreposto.session import build_session
from entreposto.sources.schemas import SCHEMAS
from entreposto.sources.tables import Sources
from entreposto.warehouse.store import Warehouse
from tests import odd_rows, small_shop
from tests.support import connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "tables"),
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": (
            f"-XX:+UseParallelGC -Xmn500m -Dderby.stream.error.file={tmp_dir}/derby.log"
        ),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def _write_tables(
    output_dir: Path,
    template_dir: Path,
    rows_by_table: dict[str, list],
    keep_rows: bool,
) -> str:
    for name in SCHEMAS:
        table = pq.read_table(template_dir / f"{name}.parquet")
        records = [
            dict(zip(table.column_names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        extra_rows = pa.Table.from_pylist(records, table.schema)
        combined = pa.concat_tables(
            [extra_rows, table if keep_rows else table.slice(0, 0)]
        )
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def source_dir(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Source tables at the smallest scale factor, with edge-case rows prepended to each."""
    output_dir = tmp_path_factory.mktemp("sources")
    return _write_tables(
        output_dir, data_dir / "sf0.001", odd_rows.ROWS, keep_rows=True
    )


@pytest.fixture(scope="session")
def shop_dir(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A shop dataset small enough to compute expected results by hand."""
    output_dir = tmp_path_factory.mktemp("shop")
    return _write_tables(
        output_dir, data_dir / "sf0.001", small_shop.ROWS, keep_rows=False
    )


@pytest.fixture
def shop_with(
    shop_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """A factory that writes the shop dataset with extra rows per table and returns its path."""

    def write_shop(**rows_by_table: list) -> str:
        return _write_tables(
            tmp_path_factory.mktemp("shop"),
            Path(shop_dir),
            rows_by_table,
            keep_rows=True,
        )

    return write_shop


@pytest.fixture(scope="session")
def empty_dir(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    return _write_tables(output_dir, data_dir / "sf0.001", {}, keep_rows=False)


@pytest.fixture
def sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources.parquet(spark, source_dir)


@pytest.fixture
def shop(spark: SparkSession, shop_dir: str) -> Sources:
    return Sources.parquet(spark, shop_dir)


@pytest.fixture
def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    return connect_duckdb(source_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
