"""Data quality jobs that audit the sources and the warehouse load for data owners."""

from __future__ import annotations

import uuid
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from entreposto.jobs import AS_OF
from entreposto.marts import estimates, quality
from entreposto.operators.frames import union_by_name
from entreposto.operators.screening import REASON, ROW_LABEL
from entreposto.plans import constraints
from entreposto.plans.accounting import stage_counts
from entreposto.plans.constellation import Constellation
from entreposto.sources.tables import Sources
from entreposto.warehouse.quarantine import export_csv
from entreposto.warehouse.store import Warehouse


def _online_sales(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    sources = Sources.parquet(spark, source_dir)
    return sources["vendas"], sources["venda_produto"], sources["produtos"]


def quarantine_export(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Export all rejected dimension and fact rows to CSV and return an index of them.

    Files go to a new directory under ``quarentena_csv`` in the warehouse and use its keys.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    rejects = Constellation(Sources.parquet(spark, source_dir), warehouse).rejects
    export_dir = warehouse.folder / f"quarentena_csv/{as_of}-{uuid.uuid4().hex[:8]}"
    exported = export_csv(spark, rejects, export_dir, datetime.combine(as_of, time.min))
    return union_by_name(
        df.select(
            lit(entity).alias("entidade"), REASON, ROW_LABEL, "pasta", "data_rejeicao"
        )
        for entity, df in exported.items()
    )


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile row counts per stage: read, dropped, rejected, accepted and written."""
    return stage_counts(Constellation(Sources.parquet(spark, source_dir)))


def warehouse_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find dimension and fact rows that would violate a relational warehouse's constraints."""
    constellation = Constellation(Sources.parquet(spark, source_dir))
    return constraints.warehouse_violations(constellation.tables)


def source_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find source rows with orphaned, missing or duplicate keys, or text over the length limit."""
    return constraints.source_violations(Sources.parquet(spark, source_dir))


def approx_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile raw source text columns: missing values, lengths and approximate distinct counts."""
    sources = Sources.parquet(spark, source_dir)
    table_names = "clientes", "produtos", "vendas_fisicas", "reviews"
    return estimates.profile_text_columns({name: sources[name] for name in table_names})


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count late-arriving sales and reviews per week, and those a date-based load would miss."""
    sources = Sources.parquet(spark, source_dir)
    return quality.count_late_arrivals(sources["vendas"], sources["reviews"])


def sale_item_collapse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the revenue error from collapsing each online sale to its first product."""
    return quality.compute_sale_grain_error(*_online_sales(spark, source_dir))


def missing_product_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the first five products sold online but missing from the catalogue, and their impact."""
    return quality.find_missing_products(*_online_sales(spark, source_dir))


def sale_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile amounts charged online against the warehouse's catalogue-priced revenue."""
    return quality.reconcile_sale_totals(*_online_sales(spark, source_dir))
