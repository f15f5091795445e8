"""Customer reports: value, retention and moves between districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    months_between,
    when,
    year,
)

from entreposto.functions.dates import month_start
from entreposto.functions.numbers import AMOUNT_TYPE, total
from entreposto.marts.reviews import review_measures
from entreposto.marts.sales import CHANNELS, fact_revenue
from entreposto.operators.districts import UNKNOWN


def build_profiles(
    customers: DataFrame, sales_facts: DataFrame, review_facts: DataFrame
) -> DataFrame:
    """Return every customer with their purchase metrics for both channels and review sentiment."""
    purchase_stats = (
        sales_facts.groupBy("cliente_id", "fonte_id", "venda_id")
        .agg(F.sum(fact_revenue()).alias("receita"), F.max("data").alias("data"))
        .groupBy("cliente_id")
        .agg(
            *(
                count_if(col("fonte_id") == source_id).alias(f"vendas_{channel}")
                for channel, source_id in CHANNELS.items()
            ),
            F.sum("receita").alias("receita"),
            F.max("data").alias("ultima_compra"),
        )
    )
    review_stats = review_facts.groupBy("cliente_id").agg(*review_measures())
    has_online = col("vendas_online") > 0
    has_store = col("vendas_loja") > 0
    channel = (
        when(has_online & has_store, "both")
        .when(has_online, "online")
        .when(has_store, "store")
    )
    return (
        customers.join(purchase_stats, "cliente_id", "left")
        .join(review_stats, "cliente_id", "left")
        .fillna(0, ["vendas_online", "vendas_loja", "reviews"])
        .select(
            "cliente_id",
            "distrito",
            channel.otherwise("none").alias("canal"),
            "vendas_online",
            "vendas_loja",
            coalesce("receita", lit(0)).cast(AMOUNT_TYPE).alias("receita"),
            "ultima_compra",
            "reviews",
            "polaridade_media",
            "estrelas_media",
        )
    )


def cohort_retention(sales: DataFrame, account_keys: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first online sale.

    Sales are pre-aggregated to one row per customer and month, which bounds the size of both windows.
    """
    monthly_activity = (
        sales.groupBy("cliente_id", month_start("data_venda").alias("mes"))
        .agg(F.sum("valor_total").alias("valor"))
        .join(account_keys.select("cliente_id", "sk"), "cliente_id")
        .groupBy("sk", "mes")
        .agg(F.sum("valor").alias("valor"))
        .withColumn("coorte", F.min("mes").over(Window.partitionBy("sk")))
    )
    month_offset = months_between("mes", "coorte").cast("int").alias("meses")
    cohort_stats = monthly_activity.groupBy("coorte", month_offset).agg(
        count("*").alias("clientes"), total("valor").alias("valor")
    )
    retention_rate = col("clientes") / F.max("clientes").over(
        Window.partitionBy("coorte")
    )
    return cohort_stats.select(
        "coorte", "meses", "clientes", retention_rate.alias("retencao"), "valor"
    )


def count_district_moves(periods: DataFrame) -> DataFrame:
    """Count moves by year, origin and destination.

    Changes from the unknown district are data corrections, so they are excluded.
    """
    return (
        periods.filter(col("distrito_anterior") != UNKNOWN)
        .groupBy(
            year("data_inicio").alias("ano"),
            col("distrito_anterior").alias("origem"),
            col("distrito").alias("destino"),
        )
        .agg(
            count("*").alias("mudancas"), count_distinct("cliente_id").alias("clientes")
        )
    )
