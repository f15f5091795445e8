"""Forecast weekly units per category as its recent level times a historical seasonal factor."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
)

from entreposto.scratch import materialize
from entreposto.warehouse.model import Table

FORECAST_ERRORS = Table(
    "avaliacao_previsao", "semanas bigint, erro_modelo double, erro_media double"
)

WEEKS_IN_YEAR = 52
# Lookback windows, in weeks, used by the model and the baseline to estimate a category's level.
LEVEL_WEEKS = 26
BASELINE_WEEKS = 13


def forecast_units(items: DataFrame, start: date, weeks: int = 13) -> DataFrame:
    """Forecast units per ``categoria`` for ``weeks`` weeks from ``start``, up to half a year.

    Only items dated before ``start`` are used for training. Returns, per category and ``semana``,
    the actual ``unidades``, the forecast ``previsto`` and the baseline ``media`` (a recent mean).

    A week's seasonal factor is the units sold in that week in prior years divided by those years'
    preceding level. It is pooled across categories, so small ones share the seasonality of large
    ones, and it also captures typical growth.
    """
    week, units = col("week"), col("count")
    week_offset = (
        floor(datediff("data_venda", lit(start)) / 7).cast("int").alias("week")
    )
    weekly = materialize(items.groupBy("categoria", week_offset).count())
    history = weekly.filter(week < 0)

    levels = history.groupBy("categoria").agg(
        *(
            (F.sum(when(week >= -lookback, units).otherwise(0)) / lookback).alias(name)
            for name, lookback in {
                "level": LEVEL_WEEKS,
                "media": BASELINE_WEEKS,
            }.items()
        )
    )
    horizon = levels.withColumn("week", explode(sequence(lit(0), lit(weeks - 1))))
    return (
        horizon.join(_seasonal_factors(history, weeks), "week", "left")
        .join(weekly, ["categoria", "week"], "left")
        .select(
            "categoria",
            date_add(lit(start), week * 7).alias("semana"),
            coalesce(units, lit(0)).alias("unidades"),
            coalesce(col("level") * col("factor"), "media").alias("previsto"),
            "media",
        )
    )


def _seasonal_factors(history: DataFrame, weeks: int) -> DataFrame:
    """Compute a ``factor`` per forecast ``week`` from prior years with a complete level window."""
    week, units = col("week"), col("count")
    season_week = pmod(week + LEVEL_WEEKS, WEEKS_IN_YEAR) - LEVEL_WEEKS
    season_origin = week - season_week
    first_week = history.agg(F.min(week)).scalar()
    totals = (
        history.filter(
            (season_origin < 0) & (season_origin - LEVEL_WEEKS >= first_week)
        )
        .groupBy(season_week.alias("week"))
        .agg(F.sum(units).alias("count"))
    )
    level = totals.filter(week < 0).agg(F.sum(units) / LEVEL_WEEKS).scalar()
    return totals.filter(week.between(0, weeks - 1)).select(
        week, (units / level).alias("factor")
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the total absolute error of the model and of the baseline."""
    return forecast.agg(
        count_distinct("semana").alias("semanas"),
        F.sum(F.abs(col("previsto") - col("unidades"))).alias("erro_modelo"),
        F.sum(F.abs(col("media") - col("unidades"))).alias("erro_media"),
    )
