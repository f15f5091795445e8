"""Load, maintain and query a retail data warehouse."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from entreposto.jobs.listing import JOBS
from entreposto.marts.dashboards import DASHBOARDS
from entreposto.operators.frames import union_by_name
from entreposto.plans import ingest
from entreposto.plans.gaps import get_source_status
from entreposto.plans.history import track_customer_districts
from entreposto.plans.load import retry_rejects, run_load
from entreposto.session import build_session
from entreposto.sources.database import Database, with_review_store, with_shop_database
from entreposto.sources.documents import read_review_arrays, read_review_lines
from entreposto.sources.files import read_lines
from entreposto.sources.tables import Sources
from entreposto.streaming import customers, load, revenue, reviews, store
from entreposto.streaming.inbox import FileStreamSource
from entreposto.warehouse import model
from entreposto.warehouse.quarantine import QUARANTINE
from entreposto.warehouse.relational import publish
from entreposto.warehouse.store import Warehouse

# Streaming jobs and the source tables that each one reads from the inbox.
_STREAMS = {
    "load": (load.load_arrivals, ["vendas", "reviews"]),
    "revenue": (revenue.track_weekly_revenue, ["vendas", "venda_produto"]),
    "scores": (reviews.score_reviews, ["reviews"]),
    "alerts": (lambda _, *args: reviews.watch_negative_reviews(*args), ["reviews"]),
    "accounts": (customers.upsert_accounts, ["clientes_alteracoes"]),
    "store": (store.validate_store_sales, ["vendas_fisicas"]),
}

# Readers for the streaming output tables, keyed by SQL view name.
_STREAM_TABLES = {
    "receita_semanal": revenue.WEEKLY_REVENUE.read,
    "reviews_pontuadas": lambda warehouse: warehouse.read(reviews.SCORED_REVIEWS),
    "alertas": reviews.alerts,
    "contas_atuais": customers.current_accounts,
    "loja_validada": store.accepted_sales,
    "loja_contagens": store.STORE_COUNTS.read,
}

# Reader and writer for each input file format.
_INGEST_FORMATS = {
    "store-csv": (read_lines, ingest.stage_store_files),
    "customer-csv": (read_lines, ingest.stage_customer_files),
    "product-csv": (read_lines, ingest.merge_product_files),
    "review-json": (read_review_arrays, ingest.stage_review_files),
    "review-jsonl": (read_review_lines, ingest.stage_review_files),
}

_MAX_DISPLAY_ROWS = 50

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("entreposto").setLevel(logging.INFO)
    result = options.run(build_session(options.master), options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run an initial or weekly incremental warehouse load, or resume an interrupted one."""
    load_kwargs = {
        "lookback_days": options.lookback_days,
        "reject_folder": options.rejects,
    }
    run_load(*_open_all_inputs(spark, options), options.as_of, **load_kwargs)


def _retry_quarantined(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load quarantined online sales and reviews that now pass validation."""
    retry_rejects(*_open_all_inputs(spark, options), options.as_of)


def _update_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply account changes to the customer dimension and record district history."""
    sources, warehouse = _open_storage(spark, options)
    changes = sources["clientes_alteracoes"]
    geography = sources["geografia"]
    track_customer_districts(warehouse, sources["clientes"], changes, geography)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process the files added to the inbox since this stream last ran."""
    job, tables = _STREAMS[options.name]
    stream_sources = (
        FileStreamSource(spark, options.inbox, table, options.files_per_batch)
        for table in tables
    )
    job(*_open_storage(spark, options), *stream_sources)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest CSV or JSON files into their target table and quarantine malformed records."""
    read, write = _INGEST_FORMATS[options.kind]
    write(Warehouse(spark, options.warehouse), read(spark, options.path), options.batch)


def _build_dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute a dashboard's metrics from the loaded warehouse."""
    dashboard = DASHBOARDS[options.name]
    return dashboard.build(Warehouse(spark, options.warehouse).read).orderBy(
        *dashboard.by
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query against the model, quarantine and streaming output tables."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.register_views(*model.MODEL, QUARANTINE)
    for name, read in _STREAM_TABLES.items():
        read(warehouse).createOrReplaceTempView(name)
    return spark.sql(options.query)


def _get_status(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the fact count, high-water mark and reject count for each source."""
    return get_source_status(Warehouse(spark, options.warehouse))


def _list_quarantined(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List quarantined rows with their rejection reasons."""
    warehouse = Warehouse(spark, options.warehouse)
    reject_sinks = customers.REJECTED_EDITS, store.REJECTED_STORE_SALES
    rejects = union_by_name(
        [warehouse.read(QUARANTINE), *(sink.read(warehouse) for sink in reject_sinks)]
    )
    return (
        rejects.filter(rejects["entidade"] == options.entity)
        if options.entity
        else rejects
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish pending loads to a relational database."""
    publish(Warehouse(spark, options.warehouse), Database(spark, **options.database))


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files that repeated loads have left in a table."""
    table = next(table for table in model.MODEL if table.name == options.table)
    Warehouse(spark, options.warehouse).compact(table)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one job on the source tables."""
    job = JOBS[options.name]
    available_kwargs = {
        "warehouse_dir": options.warehouse,
        "as_of": options.as_of,
        "cutoff": options.cutoff,
    }
    param_names = (
        name for name in inspect.signature(job).parameters if available_kwargs.get(name)
    )
    return job(
        spark, options.sources, **{name: available_kwargs[name] for name in param_names}
    )


def _open_storage(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Sources, Warehouse]:
    return Sources.parquet(spark, options.sources), Warehouse(spark, options.warehouse)


def _open_all_inputs(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Sources, Warehouse]:
    """Like :func:`_open_storage`, but apply any database or file source overrides."""
    sources, warehouse = _open_storage(spark, options)
    if options.shop_database:
        sources = with_shop_database(sources, Database(spark, **options.shop_database))
    if options.review_store:
        sources = with_review_store(sources, **options.review_store)
    return (
        ingest.with_file_sources(
            sources, warehouse, options.store_csv, options.review_json
        ),
        warehouse,
    )


def _read_json_file(path: str) -> dict:
    """Read connection settings from a JSON file to keep passwords off the command line."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="entreposto", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    common_options = {
        "sources": {
            "required": True,
            "help": "the folder of source tables, as NAME.parquet",
        },
        "warehouse": {"required": True, "help": "the warehouse's folder"},
        "output": {
            "help": "a new folder to write the result to, instead of showing its start"
        },
        "as-of": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "the business day, whose own rows are left for the next run (default: today)",
        },
    }

    def add_command(
        name: str, handler: Command, *option_names: str, **kwargs: object
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(run=handler)
        for option in option_names:
            subparser.add_argument(f"--{option}", **common_options[option])
        return subparser.add_argument

    json_file_kwargs = {"type": _read_json_file, "metavar": "FILE"}

    add_load_arg = add_command("load", _load, "sources", "warehouse", "as-of")
    add_load_arg(
        "--lookback-days", type=int, default=0, help="days to read again, for late rows"
    )
    add_load_arg(
        "--rejects", help="a folder in which each run also leaves its rejects as CSV"
    )
    for add_arg in (
        add_load_arg,
        add_command("retry", _retry_quarantined, "sources", "warehouse", "as-of"),
    ):
        add_arg("--store-csv", help="take the store sales from this CSV file or folder")
        add_arg("--review-json", help="take the reviews from this JSON file or folder")
        add_arg(
            "--shop-database",
            **json_file_kwargs,
            help="take the online shop from this database",
        )
        add_arg(
            "--review-store",
            **json_file_kwargs,
            help="take the reviews from this document store",
        )

    add_command("history", _update_history, "sources", "warehouse")

    add_arg = add_command("stream", _run_stream, "sources", "warehouse")
    add_arg("name", choices=_STREAMS)
    add_arg(
        "--inbox",
        required=True,
        help="the folder in which files arrive, as TABLE/*.parquet",
    )
    add_arg(
        "--files-per-batch",
        type=int,
        help="the most files of a table to take in at once",
    )

    add_arg = add_command("ingest", _ingest, "warehouse")
    add_arg("kind", choices=_INGEST_FORMATS)
    add_arg("path", help="a file or a folder of files")
    add_arg("--batch", help="a name for the delivery; the same name is only taken once")

    add_command("dashboard", _build_dashboard, "warehouse", "output")(
        "name", choices=DASHBOARDS
    )
    add_command("sql", _run_sql, "warehouse", "output")("query")
    add_command("status", _get_status, "warehouse", "output")
    add_command("quarantine", _list_quarantined, "warehouse", "output")(
        "--entity", help="only this entity"
    )
    add_command("publish", _publish, "warehouse")(
        "--database", required=True, **json_file_kwargs
    )
    table_names = [table.name for table in model.MODEL]
    add_command("compact", _compact, "warehouse")("table", choices=table_names)

    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    help_kwargs = {
        "epilog": "\n".join(summaries),
        "formatter_class": argparse.RawTextHelpFormatter,
    }
    add_arg = add_command("job", _run_job, "sources", "output", "as-of", **help_kwargs)
    add_arg("name", choices=JOBS, metavar="NAME", help="one of the jobs below")
    add_arg(
        "--warehouse", help="where the job stores its tables, if they are to be kept"
    )
    add_arg(
        "--cutoff",
        type=date.fromisoformat,
        help="for models: learn from the rows before this day",
    )
    return parser
