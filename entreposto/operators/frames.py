"""Helpers for creating, combining and extending DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame of strings and numbers as a literal, avoiding Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_parsed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns that are expensive to compute, evaluating each once per row.

    After a plain ``withColumns`` the optimizer inlines an expression into every filter and join
    condition that uses it. Wrapping the expressions in a generator prevents this.
    """
    parsed = struct(*(expr.alias(name) for name, expr in columns.items()))
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, inline(array(parsed)))
