"""Product reports: store prices, co-purchases and review metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from entreposto.functions.numbers import AMOUNT_TYPE, PRICE_TYPE, total
from entreposto.marts.reviews import review_measures
from entreposto.marts.sales import aggregate_unit_totals
from entreposto.operators.cooccurrence import find_frequent_pairs
from entreposto.operators.joins import lookup
from entreposto.scratch import materialize


def compute_price_differences(
    store_items: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compare each product's positive store prices with its catalogue price.

    The exact median is computed from a histogram of distinct prices, which avoids shuffling all of
    a best-selling product's rows into one partition.
    """
    paid_price = col("preco")
    units = col("count")
    list_price = col("preco_catalogo")
    histogram = (
        store_items.filter(paid_price > 0).groupBy("produto_id", "preco").count()
    )
    catalogue_prices = catalogue.withColumn(
        "preco_catalogo", col("produto_preco").cast(PRICE_TYPE)
    )
    window = Window.partitionBy("produto_id")
    reaches_median = 2 * F.sum(units).over(window.orderBy(paid_price)) >= F.sum(
        units
    ).over(window)
    return (
        histogram.join(catalogue_prices, "produto_id")
        .withColumn("_past_middle", reaches_median)
        .groupBy("produto_id", "preco_catalogo")
        .agg(
            F.sum(units).alias("unidades"),
            F.min(paid_price).alias("preco_minimo"),
            F.min(when(col("_past_middle"), paid_price)).alias("preco_mediano"),
            F.max(paid_price).alias("preco_maximo"),
            F.sum(when(paid_price < list_price, units).otherwise(0)).alias("abaixo"),
            total((paid_price - list_price) * units).alias("diferenca"),
        )
    )


def find_co_purchased_products(items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` online sales, with their lift."""
    basket_items = materialize(
        items.select("venda_id", "produto_id").toDF("basket", "item").distinct()
    )
    num_baskets = basket_items.agg(count_distinct("basket")).scalar()
    support = basket_items.groupBy("item").count()
    pairs = find_frequent_pairs(basket_items, min_baskets).toDF(
        "produto_a", "produto_b", "juntos"
    )
    for side in "ab":
        pairs = lookup(
            pairs, support.toDF(f"produto_{side}", f"vendas_{side}"), f"produto_{side}"
        )
    lift_denominator = col("vendas_a").cast("double") * col("vendas_b")
    lift = (col("juntos").cast("double") * num_baskets / lift_denominator).alias("lift")
    return pairs.select(
        "produto_a", "produto_b", "juntos", "vendas_a", "vendas_b", lift
    )


def aggregate_sales_and_reviews(
    units: DataFrame, scored_reviews: DataFrame
) -> DataFrame:
    """Join sales and review metrics by product and year, aggregating each first to avoid fan-out."""
    year = F.year("data").alias("ano")
    grouped_reviews = scored_reviews.dropna(subset=["produto_id"]).groupBy(
        "produto_id", year
    )
    joined_df = aggregate_unit_totals(units, "produto_id", year).join(
        grouped_reviews.agg(*review_measures()), ["produto_id", "ano"], "full"
    )
    return joined_df.select(
        "produto_id",
        "ano",
        coalesce("receita", lit(0)).cast(AMOUNT_TYPE).alias("receita"),
        coalesce("unidades", lit(0)).alias("unidades"),
        coalesce("reviews", lit(0)).alias("reviews"),
        "estrelas_media",
        "polaridade_media",
    )
