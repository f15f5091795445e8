"""Jobs that each build one dimension, or one source's part of it, from the full source tables.

Surrogate keys continue from those already in the warehouse, so these jobs are safe to rerun and to
interleave with the loads in :mod:`entreposto.jobs.loads`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from entreposto.operators.joins import get_new_rows, with_match_flag
from entreposto.operators.screening import REASON
from entreposto.plans import customers
from entreposto.plans.constellation import Constellation
from entreposto.sources.tables import Sources
from entreposto.warehouse import model
from entreposto.warehouse.quarantine import quarantine_rejects
from entreposto.warehouse.store import Warehouse


def _build_constellation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> Constellation:
    return Constellation(
        Sources.parquet(spark, source_dir), Warehouse(spark, warehouse_dir)
    )


def _insert_and_read(
    constellation: Constellation, table: model.Table, rows: DataFrame
) -> DataFrame:
    constellation.warehouse.insert_new(table, rows)
    return constellation.warehouse.read(table)


def dim_customer_online(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate online accounts by customer and quarantine records with no name."""
    constellation = _build_constellation(spark, source_dir, warehouse_dir)
    quarantine_rejects(
        constellation.warehouse,
        customers.get_online_rejects(constellation.online_customers),
    )
    return constellation.online_customers.accepted


def dim_customer_store(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate store rows by customer and flag each record to keep, skip or quarantine."""
    constellation = _build_constellation(spark, source_dir, warehouse_dir)
    quarantine_rejects(
        constellation.warehouse,
        customers.get_store_rejects(constellation.store_customers),
    )
    return constellation.store_customers.rows.drop(REASON)


def dim_customer(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the customer dimension from both channels, with online records taking precedence."""
    constellation = _build_constellation(spark, source_dir, warehouse_dir)
    return _insert_and_read(constellation, model.CUSTOMERS, constellation.customers)


def customer_crosswalk(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Map accounts and store cards to surrogate keys, flagging those present in the dimension."""
    constellation = _build_constellation(spark, source_dir, warehouse_dir)
    dimension_keys = constellation.customers.select(col("cliente_id").alias("sk"))
    crosswalk = customers.build_account_crosswalk(constellation.accounts).unionByName(
        constellation.cards
    )
    warehouse = constellation.warehouse
    table = model.CROSSWALK
    warehouse.upsert(
        table, get_new_rows(crosswalk, warehouse.read(table), table.columns)
    )
    flagged = with_match_flag(
        warehouse.read(table), dimension_keys, "sk", "na_dimensao"
    )
    return flagged.select(*table.columns, "na_dimensao")


def dim_product_store(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Derive a product catalogue from store sales and quarantine invalid records."""
    constellation = _build_constellation(spark, source_dir, warehouse_dir)
    quarantine_rejects(constellation.warehouse, *constellation.store_catalogue.rejects)
    return constellation.store_catalogue.products


def dim_product(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the product dimension from the online catalogue plus store-only products."""
    constellation = _build_constellation(spark, source_dir, warehouse_dir)
    return _insert_and_read(constellation, model.PRODUCTS, constellation.products)


def dim_zone(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the zone dimension, assigning a key to each district seen in either channel."""
    return _build_constellation(spark, source_dir, warehouse_dir).zones


def dim_calendar(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the calendar dimension from every date with a sale or a review."""
    constellation = _build_constellation(spark, source_dir, warehouse_dir)
    return _insert_and_read(constellation, model.CALENDAR, constellation.calendar)


def dim_feedback(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the feedback dimension with each review's key, top three terms and emotion label."""
    constellation = _build_constellation(spark, source_dir, warehouse_dir)
    constellation.warehouse.insert_new(model.FEEDBACK, constellation.feedback)
    return constellation.feedback.select(
        "feedback_id", "review_id", "top3termos", "top3emocoes"
    )
