"""Sales aggregates by district, age band, channel, period and product."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    grouping_id,
    inline,
    isnull,
    lag,
    lead,
    lit,
    quarter,
    sequence,
    stack,
    struct,
    substring_index,
    when,
)

from entreposto.functions.dates import age, month_start, week_start
from entreposto.functions.numbers import AMOUNT_TYPE, safe_divide, total
from entreposto.operators.districts import UNKNOWN
from entreposto.operators.frames import union_by_name
from entreposto.operators.joins import lookup
from entreposto.operators.survivorship import get_top_n_per_group
from entreposto.scratch import materialize
from entreposto.warehouse.model import ONLINE, STORE

# The ages at which a new band starts.
AGE_BANDS = (25, 35, 45, 55, 65)

CHANNELS = {"online": ONLINE, "loja": STORE}


def fact_revenue() -> Column:
    return col("quantidade") * col("precounitario")


def with_totals(facts: DataFrame) -> DataFrame:
    return facts.withColumns({"receita": fact_revenue(), "unidades": col("quantidade")})


def aggregate_measures(sales: DataFrame, group_col: str) -> DataFrame:
    """Aggregate revenue, units, distinct sales and distinct customers by ``group_col``.

    Each row is stacked into two, one keyed by sale and one by customer. Partial aggregation
    reduces both to one row per key before the only large shuffle.
    """
    stacked = sales.select(
        group_col,
        stack(
            lit(2),
            *map(col, ("fonte_id", "venda_id", "receita", "unidades")),
            *(lit(None), col("cliente_id"), lit(None), lit(None)),
        ).alias("channel", "key", "receita", "unidades"),
    )
    key_totals = stacked.groupBy(group_col, "channel", "key").agg(
        F.sum("receita").alias("receita"), F.sum("unidades").alias("unidades")
    )
    return key_totals.groupBy(group_col).agg(
        total("receita").alias("receita"),
        F.sum("unidades").alias("unidades"),
        count("channel").alias("vendas"),
        count_if(isnull("channel")).alias("clientes"),
    )


def aggregate_by_zone(facts: DataFrame, zones: DataFrame) -> DataFrame:
    zone_names = zones.select("zona_id", "distrito")
    return zone_names.join(
        aggregate_measures(with_totals(facts), "zona_id"), "zona_id"
    ).drop("zona_id")


def aggregate_by_age_band(
    facts: DataFrame, customers: DataFrame, bands: Sequence[int] = AGE_BANDS
) -> DataFrame:
    birth_dates = customers.select("cliente_id", "data_nascimento")
    return aggregate_measures_by_age(
        lookup(with_totals(facts), birth_dates, "cliente_id"), bands
    )


def aggregate_measures_by_age(
    sales: DataFrame, bands: Sequence[int] = AGE_BANDS
) -> DataFrame:
    """Aggregate the measures by the customer's age band on the sale date."""
    customer_age = col("_age")
    band = when(customer_age < bands[0], f"<{bands[0]}")
    for start, end in pairwise(bands):
        band = band.when(customer_age < end, f"{start}-{end - 1}")
    band = band.when(customer_age >= bands[-1], f"{bands[-1]}+")
    sales_with_age = sales.withColumn("_age", age(col("data_nascimento"), col("data")))
    return aggregate_measures(sales_with_age.withColumn("faixa", band), "faixa")


def aggregate_by_channel(sales: DataFrame) -> DataFrame:
    """Pivot monthly measures by channel. ``sales`` must include ``receita`` and ``unidades``."""
    monthly = sales.groupBy(month_start("data").alias("mes"), "fonte_id").agg(
        F.sum("receita").alias("receita"),
        F.sum("unidades").alias("unidades"),
        count_distinct("venda_id").alias("vendas"),
    )
    measure_types = {"receita": AMOUNT_TYPE, "unidades": "bigint", "vendas": "bigint"}
    pivoted = monthly.groupBy("mes").agg(
        *(
            F.sum(when(col("fonte_id") == source_id, col(measure)).otherwise(0))
            .cast(data_type)
            .alias(f"{measure}_{channel}")
            for measure, data_type in measure_types.items()
            for channel, source_id in CHANNELS.items()
        )
    )
    return pivoted.withColumns(
        {
            f"venda_media_{channel}": safe_divide(
                col(f"receita_{channel}"), col(f"vendas_{channel}")
            )
            for channel in CHANNELS
        }
    )


def rollup_by_calendar(online_sales: DataFrame, store_sales: DataFrame) -> DataFrame:
    """Roll up one row per sale and date into date, month, quarter, year and grand totals.

    A store sale can appear on several dates. It is counted only on its first date in each period,
    which makes the distinct sale count additive: every level is summed from the daily totals.
    """

    def period_labels(date_col: Column) -> dict[str, Column]:
        date_str = date_col.cast("string")
        year = substring_index(date_str, "-", 1)
        return {
            "date": date_str,
            "month": substring_index(date_str, "-", 2),
            "quarter": concat(year, lit("-Q"), quarter(date_col).cast("string")),
            "year": year,
            "total": when(date_col.isNotNull(), "total"),
        }

    previous_date = lag("data").over(Window.partitionBy("venda_id").orderBy("data"))
    daily = (
        union_by_name([online_sales, store_sales.withColumn("_before", previous_date)])
        .groupBy("data", "_before")
        .agg(
            F.sum("receita").alias("receita"),
            F.sum("unidades").alias("unidades"),
            count("*").alias("_sales"),
        )
    )
    previous_periods = period_labels(col("_before"))
    levels = (
        struct(
            lit(level).alias("nivel"),
            period.alias("periodo"),
            when(period == previous_periods[level], 0)
            .otherwise(col("_sales"))
            .alias("vendas"),
        )
        for level, period in period_labels(col("data")).items()
    )
    return (
        daily.select("receita", "unidades", inline(array(*levels)))
        .groupBy("nivel", "periodo")
        .agg(
            total("receita").alias("receita"),
            F.sum("unidades").alias("unidades"),
            F.sum("vendas").alias("vendas"),
        )
    )


def aggregate_unit_totals(units: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate sold units into ``receita`` and ``unidades`` per group."""
    measures = total("preco").alias("receita"), count("*").alias("unidades")
    return units.groupBy(*group_cols).agg(*measures)


def rollup_by_product_hierarchy(units: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales by category, subcategory and brand, with each share of the parent's revenue."""
    levels = "categoria", "subcategoria", "marca"
    depth = len(levels) - bit_count(grouping_id())
    subtotals = (
        aggregate_unit_totals(units, "produto_id")
        .join(products.select("produto_id", *levels), "produto_id")
        .rollup(*levels)
        .agg(
            depth.alias("nivel"),
            total("receita").alias("receita"),
            F.sum("unidades").alias("unidades"),
            count("*").alias("produtos"),
        )
    )
    ancestors = (
        when(col("nivel") > level, col(name)) for level, name in enumerate(levels, 1)
    )
    parent_revenue = F.sum("receita").over(Window.partitionBy("nivel", *ancestors))
    return subtotals.select(
        "nivel",
        *(coalesce(name, lit("*")).alias(name) for name in levels),
        "receita",
        "unidades",
        "produtos",
        when(col("nivel") > 0, safe_divide(col("receita"), parent_revenue)).alias(
            "quota"
        ),
    )


def get_top_products(units: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top products by revenue per known district and year, with their revenue share."""
    group_cols = ["distrito", "ano"]
    district_units = units.filter(col("distrito") != UNKNOWN).withColumn(
        "ano", F.year("data")
    )
    product_totals = materialize(
        aggregate_unit_totals(district_units, *group_cols, "produto_id")
    )
    group_totals = product_totals.groupBy(*group_cols).agg(
        F.sum("receita").alias("_whole")
    )
    order = [desc("receita"), col("produto_id")]
    top_products = get_top_n_per_group(
        product_totals, group_cols, order, top_n, "posicao"
    )
    share = safe_divide(col("receita"), col("_whole")).alias("quota")
    return top_products.join(group_totals, group_cols).select(
        *group_cols, "posicao", "produto_id", "receita", "unidades", share
    )


def compute_weekly_trend(sales: DataFrame) -> DataFrame:
    """Compute gap-filled weekly revenue per district, its 4-week moving average and 52-week lag."""
    district_window = Window.partitionBy("distrito").orderBy("semana")
    weekly = sales.groupBy("distrito", week_start("data").alias("semana")).agg(
        total("receita").alias("receita")
    )
    days_covered = coalesce(
        datediff(lead("semana").over(district_window), "semana"), lit(7)
    )
    gap_filled = (
        weekly.withColumn("_covered", days_covered)
        .withColumn("_offset", explode(sequence(lit(0), col("_covered") - 7, lit(7))))
        .select(
            "distrito",
            date_add("semana", "_offset").alias("semana"),
            when(col("_offset") == 0, col("receita")).otherwise(0).alias("receita"),
        )
    )
    rolling_window = district_window.rowsBetween(-3, Window.currentRow)
    return gap_filled.withColumns(
        {
            "media_4_semanas": safe_divide(
                F.sum("receita").over(rolling_window), count("*").over(rolling_window)
            ),
            "receita_ano_anterior": lag("receita", 52).over(district_window),
        }
    )
