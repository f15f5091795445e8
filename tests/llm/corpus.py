"""Helpers for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, sort_rows, get_query_plan

TEXTS_SCHEMA = "doc_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"


def generate_random_text(
    rng: random.Random, num_words: int, vocab_size: int = 3000
) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def with_conflicting_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(col_names, lit("clash")))


def texts(
    spark: SparkSession, records: Iterable[tuple], *conflicting_cols: str
) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, TEXTS_SCHEMA, records), *conflicting_cols
    )


def run_duckdb_query(corpus_dir: Path, table_name: str, query: str) -> list[tuple]:
    conn = duckdb.connect()
    conn.execute(
        f"CREATE VIEW {table_name} AS FROM '{corpus_dir}/{table_name}.parquet'"
    )
    return sort_rows(conn.execute(query).fetchall())


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the plan has no Python or RDD operators and no Cartesian or nested loop joins."""
    plan = get_query_plan(df)
    for node in ("Python", "Pandas", "Arrow", "RDD", "UDF", "Cartesian", "NestedLoop"):
        assert node not in plan
