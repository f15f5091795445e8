"""Data quality reports for online sales: late arrivals, missing products and mismatched totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    min_by,
    when,
)

from entreposto.functions.dates import month_start, readable_date, week_start
from entreposto.functions.numbers import AMOUNT_TYPE, PRICE_TYPE, total
from entreposto.operators.frames import union_by_name, with_parsed
from entreposto.operators.joins import lookup
from entreposto.operators.numbering import number_rows
from entreposto.scratch import materialize


def count_late_arrivals(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count all rows, late rows and rows missed by a Monday load, by source and arrival week."""
    sources = {
        "vendas": sales.withColumnRenamed("data_venda", "data"),
        "reviews": with_parsed(reviews, data=readable_date(col("data"))).dropna(
            subset=["data"]
        ),
    }
    arrivals = union_by_name(
        df.select(lit(name).alias("origem"), "data", col("chegada").cast("date"))
        for name, df in sources.items()
    ).withColumn("semana", week_start("chegada"))
    delay_days = datediff("chegada", "data")
    return arrivals.groupBy("origem", "semana").agg(
        count("*").alias("linhas"),
        count_if(delay_days > 0).alias("atrasadas"),
        count_if(col("data") < col("semana")).alias("perdidas"),
        F.max(delay_days).alias("atraso_maximo"),
    )


def _summarize_baskets(items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each sale's first product and its unit price, plus the item count and catalogue total."""
    priced_items = lookup(
        items, catalogue.select("produto_id", "produto_preco"), "produto_id"
    )
    return priced_items.groupBy("venda_id").agg(
        min_by("produto_id", "id").alias("produto_id"),
        min_by("produto_preco", "id").cast(PRICE_TYPE).alias("precounitario"),
        count("*").alias("quantidade"),
        F.sum("produto_preco").alias("catalogo"),
        bool_and(col("produto_preco").isNotNull()).alias("_all_known"),
    )


def compute_sale_grain_error(
    sales: DataFrame, items: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute the error (``desvio``) from valuing all of a sale's items at its first product's price."""
    error = col("quantidade") * col("precounitario") - col("catalogo")
    return sales.join(_summarize_baskets(items, catalogue), "venda_id").select(
        "venda_id",
        col("data_venda").alias("data"),
        "produto_id",
        "quantidade",
        "precounitario",
        when(col("_all_known"), error).cast(AMOUNT_TYPE).alias("desvio"),
    )


def reconcile_sale_totals(
    sales: DataFrame, items: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by whether their total is below, equal to or above catalogue value."""
    charged_total = col("valor_total")
    catalogue_total = col("catalogo")
    status = (
        when(col("quantidade").isNull(), "no_items")
        .when(~col("_all_known"), "unknown_product")
        .when(charged_total == catalogue_total, "equal")
        .when(charged_total < catalogue_total, "below")
        .otherwise("above")
    )
    return (
        sales.join(_summarize_baskets(items, catalogue), "venda_id", "left")
        .groupBy(month_start("data_venda").alias("mes"), status.alias("estado"))
        .agg(
            count("*").alias("vendas"),
            total(charged_total).alias("cobrado"),
            total(catalogue_total).alias("catalogo"),
        )
    )


def find_missing_products(
    sales: DataFrame, items: DataFrame, catalogue: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the first ``limit`` sold products that are missing from the catalogue.

    ``total_em_falta`` is the item count across all missing products, not just those returned.
    """
    unmatched_items = lookup(items, catalogue, "produto_id", "left_anti")
    missing_products = materialize(
        lookup(unmatched_items, sales, "venda_id", "left_semi")
        .groupBy("produto_id")
        .agg(
            F.min("id").alias("_first"),
            count("*").alias("itens"),
            count_distinct("venda_id").alias("vendas"),
        )
    )
    ranked_products = number_rows(
        missing_products.orderBy("_first").limit(limit), ["_first"], "posicao"
    ).rows
    total_missing = (
        missing_products.agg(F.sum("itens")).scalar().alias("total_em_falta")
    )
    return ranked_products.select(
        col("posicao").cast("int"), "produto_id", "itens", "vendas", total_missing
    )
