"""Jobs that track and query customer district history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from entreposto.marts import customers
from entreposto.plans import history
from entreposto.plans.constellation import Constellation
from entreposto.sources.tables import Sources
from entreposto.warehouse.model import CUSTOMERS
from entreposto.warehouse.store import Warehouse


def _build_district_periods(sources: Sources) -> DataFrame:
    return history.build_district_periods(
        sources["clientes"], sources["clientes_alteracoes"], sources["geografia"]
    )


def customer_scd4(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Track each account's district in separate current and history tables (SCD Type 4).

    The change backlog is applied in two batches, older half first, using the same logic as later
    incremental batches. Returns the validity periods from both tables.
    """
    sources = Sources.parquet(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    changes = sources["clientes_alteracoes"]
    geography = sources["geografia"]
    tracker = history.DistrictHistory(
        warehouse, history.ACCOUNT_DISTRICTS, history.ACCOUNT_HISTORY
    )
    initial_districts = history.get_initial_districts(sources["clientes"], geography)
    warehouse.insert_new(tracker.current, initial_districts)
    median_change_id = changes.agg(percentile_approx("alteracao_id", 0.5)).first()[0]
    is_older = col("alteracao_id") <= lit(median_change_id)
    for batch in (changes.filter(is_older), changes.filter(~is_older)):
        tracker.apply(batch, geography)
    return tracker.periods()


def customer_district_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply account changes to the customer dimension and record its history by surrogate key."""
    sources = Sources.parquet(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.insert_new(CUSTOMERS, Constellation(sources, warehouse).customers)
    changes = sources["clientes_alteracoes"]
    geography = sources["geografia"]
    history.track_customer_districts(warehouse, sources["clientes"], changes, geography)
    return history.DistrictHistory(warehouse).periods()


def district_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return online sales with the customer's district as of the sale date and current district."""
    sources = Sources.parquet(spark, source_dir)
    sales = sources["vendas"].select("venda_id", "cliente_id", "data_venda")
    sales_with_district = history.with_district_as_of(
        sales, _build_district_periods(sources), "data_venda"
    )
    return sales_with_district.select(*sales.columns, "distrito", "distrito_atual")


def district_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the customers who moved between each pair of districts, per year."""
    return customers.count_district_moves(
        _build_district_periods(Sources.parquet(spark, source_dir))
    )
