"""Jobs that extract, validate and cast source rows upstream of the dimensional model."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

from entreposto.functions.dates import MIN_DATE, date_literal, readable_date
from entreposto.jobs import AS_OF
from entreposto.operators.frames import with_parsed
from entreposto.operators.joins import get_new_rows
from entreposto.plans import reviews, store_items
from entreposto.plans.extracts import Delta, high_water_mark, items_of, sale_lines
from entreposto.plans.repeats import deduplicate_store_sales
from entreposto.plans.sales import STORE_ENTITY
from entreposto.plans.sold_units import SoldUnits
from entreposto.scratch import materialize
from entreposto.sources.schemas import SCHEMAS
from entreposto.sources.tables import Sources
from entreposto.warehouse.model import Table
from entreposto.warehouse.quarantine import quarantine_rejects
from entreposto.warehouse.store import Warehouse

EXTRACTED_SALES = Table("stg_vendas", SCHEMAS["vendas"])
EXTRACTED_ITEMS = Table("stg_venda_produto", SCHEMAS["venda_produto"])
EXTRACTED_REVIEWS = Table("stg_reviews", SCHEMAS["reviews"])
FIRST_STORE_EXPORTS = Table(
    "stg_vendas_fisicas", SCHEMAS["vendas_fisicas"], key=("linha",)
)
SALE_LINES = Table(
    "linhas_venda",
    "venda_id bigint, produto_id bigint, data date, quantidade bigint",
    key=("venda_id", "produto_id"),
    dated_by="data",
)


def _filter_previous_load(rows: DataFrame, day: str, as_of: date) -> DataFrame:
    """Return rows whose arrival and event dates both precede the previous weekly run."""
    last_run = lit(as_of - timedelta(weeks=1))
    return rows.filter((col("chegada") < last_run) & (col(day) < last_run))


def sales_delta_extract(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Stage online sales and items after last week's high-water mark; return one row per sale."""
    sources = Sources.parquet(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    loaded = _filter_previous_load(sources["vendas"], "data_venda", as_of)
    delta = Delta(high_water_mark(loaded, "data_venda"), as_of)
    batch_id = str(as_of)
    warehouse.append(EXTRACTED_SALES, delta.sales(sources["vendas"]), batch_id)
    sales = warehouse.read_batch(EXTRACTED_SALES, batch_id).drop("chegada")
    warehouse.append(
        EXTRACTED_ITEMS, items_of(sales, sources["venda_produto"]), batch_id
    )

    ordered_products = sort_array(collect_list(struct("id", "produto_id")))[
        "produto_id"
    ]
    items = warehouse.read_batch(EXTRACTED_ITEMS, batch_id)
    baskets = items.groupBy("venda_id").agg(ordered_products.alias("produtos"))
    return sales.join(baskets, "venda_id", "left").select(
        *sales.columns,
        date_literal(delta.mark).alias("ultima_data"),
        coalesce("produtos", array()).alias("produtos"),
    )


def review_delta_extract(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Stage the reviews dated after last week's high-water mark and before ``as_of``."""
    raw = Sources.parquet(spark, source_dir)["reviews"]
    warehouse = Warehouse(spark, warehouse_dir)
    parsed_date = readable_date(col("data"))

    def get_watermark(df: DataFrame) -> date:
        return high_water_mark(
            _filter_previous_load(with_parsed(df, data=parsed_date), "data", as_of)
        )

    # The high-water mark is nearly always in the last few weeks, so try those before a full scan.
    watermark = get_watermark(Delta(as_of - timedelta(weeks=4), as_of).reviews(raw))
    watermark = get_watermark(raw) if watermark == MIN_DATE else watermark
    warehouse.append(
        EXTRACTED_REVIEWS, Delta(watermark, as_of).reviews(raw), str(as_of)
    )
    staged = warehouse.read_batch(EXTRACTED_REVIEWS, str(as_of)).drop("chegada")
    return staged.withColumns(
        {"data": parsed_date, "ultima_data": date_literal(watermark)}
    )


def late_sales_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    lookback_days: int = 14,
) -> DataFrame:
    """Reread the sales in the lookback window, then append and return the missing lines.

    An empty table is first seeded with what last week's run would have loaded.
    """
    sources = Sources.parquet(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sales = sources["vendas"]
    items = sources["venda_produto"]
    previous_sales = _filter_previous_load(sales, "data_venda", as_of)
    warehouse.append(SALE_LINES, sale_lines(previous_sales, items), "inicial")

    delta = Delta(
        warehouse.latest_date(SALE_LINES, as_of) or MIN_DATE, as_of, lookback_days
    )
    recent = sale_lines(delta.sales(sales), items_of(delta.sales(sales), items))
    missing = materialize(
        get_new_rows(recent, warehouse.read(SALE_LINES, delta.after), SALE_LINES.key)
    )
    warehouse.append(SALE_LINES, missing)
    is_late = col("data") <= date_literal(delta.mark)
    return missing.select(*SALE_LINES.columns, is_late.alias("atrasada"))


def store_sale_items(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Explode store sales into one typed row per unit; quarantine rows of unequal list lengths."""
    validated = store_items.validate_lists(
        Sources.parquet(spark, source_dir)["vendas_fisicas"]
    )
    quarantine_rejects(
        Warehouse(spark, warehouse_dir), validated.rejects(STORE_ENTITY, "linha")
    )
    return store_items.explode_items(validated, ["linha"]).accepted.drop(
        store_items.REJECTED_SALE
    )


def repeated_store_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the first row of each store sale; return later duplicates and conflicting versions."""
    deduped, duplicates = deduplicate_store_sales(
        Sources.parquet(spark, source_dir)["vendas_fisicas"]
    )
    Warehouse(spark, warehouse_dir).insert_new(FIRST_STORE_EXPORTS, deduped)
    return duplicates


def staged_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per unit sold in either channel, with date, district, product and price."""
    return SoldUnits(Sources.parquet(spark, source_dir), located=True).per_unit()


def staged_reviews(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return typed reviews, quarantining those with an invalid date or rating."""
    validated = reviews.validate_reviews(Sources.parquet(spark, source_dir)["reviews"])
    quarantine_rejects(
        Warehouse(spark, warehouse_dir), reviews.review_rejects(validated)
    )
    return reviews.to_typed_reviews(validated).drop("review")
