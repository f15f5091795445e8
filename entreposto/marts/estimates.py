"""Approximate metrics from fixed-size sketches, where exact results would need a full shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    posexplode,
    struct,
    substring_index,
    when,
    xxhash64,
)

from entreposto.functions.dates import month_start
from entreposto.functions.numbers import AMOUNT_TYPE
from entreposto.functions.strings import PLACEHOLDERS, SPACE
from entreposto.operators.frames import union_by_name
from entreposto.operators.sentiment import TERMS
from entreposto.scratch import materialize
from entreposto.warehouse.model import Table

BUYER_SUMMARIES = Table(
    "resumo_compradores",
    "categoria string, mes date, unidades bigint, compradores binary",
    key=("categoria", "mes"),
)

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (25, 50, 90, 99)

# Amounts below this round-trip through a double without losing cent precision.
_EXACT_AS_DOUBLE = 10**12


def build_buyer_summaries(items: DataFrame) -> DataFrame:
    """Aggregate units sold and a HyperLogLog sketch of buyers by category and month."""
    return items.groupBy("categoria", month_start("data_venda").alias("mes")).agg(
        count("*").alias("unidades"),
        hll_sketch_agg("cliente_id", SKETCH_PRECISION).alias("compradores"),
    )


def estimate_distinct_buyers(summaries: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time buyers by merging sketches, without rescanning sales."""
    month = col("mes").cast("string")
    periods = array(
        *(substring_index(month, "-", num_parts) for num_parts in (2, 1)), lit("total")
    )
    return (
        summaries.withColumn("periodo", explode(periods))
        .groupBy("categoria", "periodo")
        .agg(
            F.sum("unidades").alias("unidades"),
            hll_sketch_estimate(hll_union_agg("compradores")).alias("clientes"),
        )
    )


def estimate_sale_value_quantiles(
    online_sales: DataFrame, store_sales: DataFrame
) -> DataFrame:
    """Estimate sale value percentiles by channel and year. Each result is an observed value."""
    group_cols = ["fonte_id", "ano"]
    year = F.year("data").alias("ano")
    revenue = col("receita")
    store_totals = store_sales.groupBy("fonte_id", year, "venda_id").agg(
        F.sum(revenue).alias("receita")
    )
    sale_totals = materialize(
        union_by_name(
            [
                online_sales.select("fonte_id", year, revenue),
                store_totals.drop("venda_id"),
            ]
        )
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    estimates = sale_totals.groupBy(*group_cols).agg(
        count("*").alias("vendas"),
        percentile_approx(
            revenue.cast("double"), probabilities, QUANTILE_ACCURACY
        ).alias("_estimates"),
    )
    # The sketch stores doubles, so join back to recover the rare amounts that lose precision.
    large_amounts = (
        sale_totals.filter(
            (revenue >= _EXACT_AS_DOUBLE) | (revenue <= -_EXACT_AS_DOUBLE)
        )
        .groupBy(*group_cols, revenue.cast("double").alias("_estimate"))
        .agg(F.min(revenue).alias("_exact"))
    )
    amount = coalesce(
        col("_exact").cast(AMOUNT_TYPE), col("_estimate").cast(AMOUNT_TYPE)
    )
    return (
        estimates.select(
            *group_cols, "vendas", posexplode("_estimates").alias("_index", "_estimate")
        )
        .join(large_amounts, [*group_cols, "_estimate"], "left")
        .groupBy(*group_cols, "vendas")
        .agg(
            *(
                F.max(when(col("_index") == index, amount)).alias(f"p{percentile}")
                for index, percentile in enumerate(PERCENTILES)
            )
        )
    )


def find_heavy_hitter_terms(reviews: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find terms that account for at least ``min_share`` of all occurrences.

    Map-side partial aggregation makes exact counts as cheap as a sketch, and avoids merging every
    task's sketch on a single node.
    """
    term_counts = materialize(
        reviews.select(explode_outer(TERMS).alias("termo"))
        .groupBy("termo")
        .agg(count("termo").alias("ocorrencias"))
    )
    return term_counts.withColumn(
        "total", term_counts.agg(F.sum("ocorrencias")).scalar()
    ).filter(
        col("termo").isNotNull() & (col("ocorrencias") >= min_share * col("total"))
    )


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile string columns in one scan: nulls, placeholders, max length and estimated cardinality."""
    placeholder_pattern = rf"(?i)\A{SPACE}*+(?:{'|'.join(PLACEHOLDERS)}){SPACE}*+\z"

    def profile_column(name: str) -> Column:
        column = col(name)
        sketch = hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), SKETCH_PRECISION
        )
        return struct(
            lit(name).alias("coluna"),
            count("*").alias("linhas"),
            count_if(column.isNull()).alias("nulos"),
            count_if(column.rlike(placeholder_pattern)).alias("marcadores"),
            F.max(length(column)).alias("comprimento_maximo"),
            hll_sketch_estimate(sketch).alias("distintos"),
        )

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = array(
            *(profile_column(name) for name, dtype in df.dtypes if dtype == "string")
        )
        return df.agg(column_stats.alias("all")).select(
            lit(table_name).alias("tabela"), inline("all")
        )

    return union_by_name(
        profile_table(table_name, df) for table_name, df in tables.items()
    )
