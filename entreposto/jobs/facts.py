"""Jobs that each build one source's facts from the full source tables and quarantine rejects.

They use the warehouse's surrogate keys; dimension tables are loaded by separate jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from entreposto.concurrency import run_concurrently
from entreposto.operators.joins import get_new_rows
from entreposto.plans import load, sales
from entreposto.plans.constellation import Constellation
from entreposto.sources.tables import Sources
from entreposto.warehouse import model
from entreposto.warehouse.quarantine import quarantine_rejects
from entreposto.warehouse.store import Warehouse


def fact_sales_online(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load online sales facts with one row per sale and product, at the catalogue price."""
    warehouse = Warehouse(spark, warehouse_dir)
    constellation = Constellation(Sources.parquet(spark, source_dir), warehouse)
    online_sales = constellation.online_sales.materialized()
    run_concurrently(
        spark,
        lambda: warehouse.append(
            model.SALES, load.new_online_facts(warehouse, online_sales.facts)
        ),
        lambda: quarantine_rejects(warehouse, online_sales.rejects),
    )
    return warehouse.read(model.SALES).filter(col("fonte_id") == model.ONLINE)


def fact_sales_per_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build online sales facts at sale grain, with each sale's first product and item count."""
    sources = Sources.parquet(spark, source_dir)
    constellation = Constellation(sources)
    dimensions = constellation.dimensions
    return sales.build_sale_grain_facts(
        sources["vendas"], sources["venda_produto"], constellation.accounts, dimensions
    )


def fact_sales_store(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load store sales facts at the price paid, counting repeated list elements as quantities."""
    warehouse = Warehouse(spark, warehouse_dir)
    store_sales = Constellation(
        Sources.parquet(spark, source_dir), warehouse
    ).store_sales.materialized()
    run_concurrently(
        spark,
        lambda: warehouse.append(model.SALES, store_sales.facts, load.STORE_BATCH),
        lambda: quarantine_rejects(warehouse, *store_sales.rejects),
    )
    return warehouse.read(model.SALES).filter(col("fonte_id") == model.STORE)


def fact_reviews(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load review facts with customer, zone and feedback keys, polarity and star rating."""
    warehouse = Warehouse(spark, warehouse_dir)
    constellation = Constellation(Sources.parquet(spark, source_dir), warehouse)
    new_facts = get_new_rows(
        constellation.review_facts, warehouse.read(model.REVIEWS), "feedback_id"
    )
    run_concurrently(
        spark,
        lambda: warehouse.append(model.REVIEWS, new_facts),
        lambda: quarantine_rejects(warehouse, constellation.review_rejects),
    )
    return warehouse.read(model.REVIEWS)
