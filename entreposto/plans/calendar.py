"""The calendar dimension, built from the event dates in the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format, month, quarter, weekofyear, year

from entreposto.functions.dates import readable_date
from entreposto.operators.frames import union_by_name, with_parsed


def get_sale_dates(sales: DataFrame) -> DataFrame:
    return sales.select(col("data_venda").alias("data"))


def parse_distinct_dates(df: DataFrame) -> DataFrame:
    """Convert the string column ``data`` to dates, parsing each distinct value once."""
    return with_parsed(df.select("data").distinct(), data=readable_date(col("data")))


def build_calendar_dimension(*date_dfs: DataFrame) -> DataFrame:
    """Build one row per distinct date. ``semana`` is the ISO week, ``ano`` the calendar year."""
    distinct_dates = union_by_name(date_dfs).dropna().distinct()
    return distinct_dates.select(
        "data",
        date_format("data", "EEEE").alias("dia_semana"),
        weekofyear("data").alias("semana"),
        month("data").alias("mes"),
        quarter("data").alias("trimestre"),
        year("data").alias("ano"),
    )
