"""Jobs that load the whole warehouse and then report on it."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from entreposto.jobs import AS_OF
from entreposto.marts.dashboards import compute_dashboard_metrics
from entreposto.operators.frames import union_by_name
from entreposto.plans.accounting import table_totals
from entreposto.plans.gaps import find_missing_rows, get_source_status
from entreposto.plans.load import has_store_history, retry_rejects, run_load
from entreposto.sources.tables import Sources
from entreposto.warehouse.model import MODEL, SALES
from entreposto.warehouse.quarantine import read_exported_rejects
from entreposto.warehouse.store import Warehouse


def _load_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, as_of: date
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    run_load(Sources.parquet(spark, source_dir), warehouse, as_of)
    return warehouse


def _get_load_dates(as_of: date, runs: int) -> dict[int, date]:
    """Return the dates of the last ``runs`` weekly loads, keyed by 1-based run number."""
    return {
        number: as_of - timedelta(weeks=runs - number) for number in range(1, runs + 1)
    }


def _count_added_by_step(warehouse: Warehouse, step: Callable[[], None]) -> DataFrame:
    before = {table: warehouse.versions(table) for table in MODEL}
    step()
    return table_totals(
        lambda table: warehouse.read_changes(
            table, warehouse.versions(table) - before[table]
        )
    )


def initial_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Load online sales, store history and reviews into an empty warehouse."""
    return table_totals(_load_warehouse(spark, source_dir, warehouse_dir, as_of).read)


def incremental_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    runs: int = 2,
) -> DataFrame:
    """Replay recent weekly loads on the data available at each date; return each run's totals."""
    sources = Sources.parquet(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def replay_load(run_number: int, day: date) -> DataFrame:
        added = _count_added_by_step(
            warehouse, lambda: run_load(sources.arrived_before(day), warehouse, day)
        )
        return added.select(lit(run_number).alias("execucao"), "*")

    return union_by_name(
        [replay_load(*load) for load in _get_load_dates(as_of, runs).items()]
    )


def run_reject_files(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    runs: int = 2,
) -> DataFrame:
    """Replay recent weekly loads, export each run's rejects to CSV and read the files back."""
    sources = Sources.parquet(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    folder = warehouse.folder / "rejeicoes"
    load_dates = _get_load_dates(as_of, runs)
    for day in load_dates.values():
        run_load(sources.arrived_before(day), warehouse, day, reject_folder=folder)
    return union_by_name(
        read_exported_rejects(spark, f"{folder}/{day}").select(
            lit(number).alias("execucao"), "*"
        )
        for number, day in load_dates.items()
    )


def warehouse_gap_audit(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """List online items and reviews absent from the warehouse as rejected, pending or missed.

    An empty warehouse is first seeded with the last two weekly loads; otherwise it is not modified.
    """
    sources = Sources.parquet(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.batches(SALES):
        for day in _get_load_dates(as_of, runs=2).values():
            run_load(sources.arrived_before(day), warehouse, day)
    return find_missing_rows(sources, warehouse)


def load_restart(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Test recovery and idempotency: stop a load after the online sales, resume it, then rerun it.

    The totals after both restarts must match an uninterrupted load, with no duplicates.
    """
    interrupted = Warehouse(spark, warehouse_dir)
    run_load(
        Sources.parquet(spark, source_dir),
        interrupted,
        as_of,
        stop_after="online_sales",
    )

    def restart(phase: str) -> DataFrame:
        warehouse = _load_warehouse(spark, source_dir, interrupted.folder.path, as_of)
        totals = table_totals(warehouse.read, with_duplicates=True)
        return totals.select(lit(phase).alias("fase"), "*")

    return union_by_name([restart("resumed"), restart("repeated")])


def quarantine_recovery(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Retry rejects whose customer or product has since arrived; return totals of the added rows.

    An empty warehouse is first seeded with last week's load.
    """
    sources = Sources.parquet(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not has_store_history(warehouse):
        last_week = as_of - timedelta(weeks=1)
        run_load(sources.arrived_before(last_week), warehouse, last_week)
    return _count_added_by_step(
        warehouse, lambda: retry_rejects(sources, warehouse, as_of)
    )


def load_status(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Update the warehouse and report each source's facts, high-water mark and quarantined rows."""
    return get_source_status(_load_warehouse(spark, source_dir, warehouse_dir, as_of))


def warehouse_dashboards(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Update the warehouse and compute the metrics for its six dashboards."""
    return compute_dashboard_metrics(
        _load_warehouse(spark, source_dir, warehouse_dir, as_of).read
    )
