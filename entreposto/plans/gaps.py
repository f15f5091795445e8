"""Source-to-warehouse reconciliation: unresolved rejects and source rows that are not loaded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit, when

from entreposto.functions.dates import MIN_DATE, date_literal, readable_date
from entreposto.operators.frames import union_by_name
from entreposto.operators.joins import lookup, with_match_flag
from entreposto.operators.screening import ROW_LABEL
from entreposto.plans import reviews, sales
from entreposto.sources.tables import Sources
from entreposto.warehouse import model
from entreposto.warehouse.quarantine import QUARANTINE
from entreposto.warehouse.store import Warehouse

_LINE_KEY = ["venda_id", "produto_id"]


def get_unresolved_item_rejects(warehouse: Warehouse) -> DataFrame:
    """Return the ``id`` of each quarantined online item not loaded by a later run or retry."""
    item = from_json("registo", "id bigint, venda_id bigint, produto_id bigint")
    items = (
        _read_rejects(warehouse, sales.ONLINE_ENTITY)
        .select(item.alias("item"))
        .select("item.*")
    )
    return _find_unloaded_items(warehouse, items).select("id").distinct()


def get_unresolved_review_rejects(warehouse: Warehouse) -> DataFrame:
    """Return the ``review_id`` of each quarantined review that still has no fact row."""
    rejected = _read_rejected_labels(warehouse, reviews.ENTITY).toDF("review_id")
    return _find_unloaded_reviews(warehouse, rejected)


def get_source_status(warehouse: Warehouse) -> DataFrame:
    """Return each source's fact count, earliest date, watermark and current quarantine count."""

    def summarize(
        source: str, rejects: DataFrame, table: model.Table, **partition: int
    ) -> DataFrame:
        facts = warehouse.read(table)
        for column, value in partition.items():
            facts = facts.filter(col(column) == value)
        watermark = warehouse.latest_date(table, date.max, **partition) or MIN_DATE
        return union_by_name(
            [facts.select("data"), rejects.select(lit(1).alias("reject"))]
        ).agg(
            lit(source).alias("origem"),
            count("data").alias("factos"),
            F.min("data").alias("primeira_data"),
            date_literal(watermark).alias("ultima_data"),
            count("reject").alias("em_quarentena"),
        )

    store_rejects = _read_rejected_labels(warehouse, sales.STORE_ENTITY)
    return union_by_name(
        [
            summarize(
                "online",
                get_unresolved_item_rejects(warehouse),
                model.SALES,
                fonte_id=model.ONLINE,
            ),
            summarize("loja", store_rejects, model.SALES, fonte_id=model.STORE),
            summarize(
                "reviews", get_unresolved_review_rejects(warehouse), model.REVIEWS
            ),
        ]
    )


def find_missing_rows(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Return every online item and review in ``sources`` with no fact row, and its ``estado``.

    The status is ``quarantined`` if a load rejected the row, ``pending`` if it is dated after its
    source's watermark, and otherwise ``missed``: no weekly load will pick it up. Read-only.
    """

    def classify_rows(
        source: str, df: DataFrame, key: str, entity: str, watermark: date | None
    ) -> DataFrame:
        labelled = df.select(col(key).cast("string").alias(ROW_LABEL), "data")
        status = (
            when(col("rejected"), "quarantined")
            .when(col("data") > date_literal(watermark or MIN_DATE), "pending")
            .otherwise("missed")
        )
        flagged = with_match_flag(
            labelled, _read_rejected_labels(warehouse, entity), ROW_LABEL, "rejected"
        )
        return flagged.select(
            lit(source).alias("origem"), ROW_LABEL, "data", status.alias("estado")
        )

    sale_dates = sources["vendas"].select("venda_id", col("data_venda").alias("data"))
    # Nearly all items are already loaded, so filter those out before joining the sale dates.
    missing_items = lookup(
        _find_unloaded_items(warehouse, sources["venda_produto"]),
        sale_dates,
        "venda_id",
        "inner",
    )
    review_dates = sources["reviews"].select(
        "review_id", readable_date(col("data")).alias("data")
    )
    missing_reviews = _find_unloaded_reviews(warehouse, review_dates)
    sales_watermark = warehouse.latest_date(
        model.SALES, date.max, fonte_id=model.ONLINE
    )
    review_watermark = warehouse.latest_date(model.REVIEWS, date.max)
    return classify_rows(
        "vendas", missing_items, "id", sales.ONLINE_ENTITY, sales_watermark
    ).union(
        classify_rows(
            "reviews", missing_reviews, "review_id", reviews.ENTITY, review_watermark
        )
    )


def _read_rejects(warehouse: Warehouse, entity: str) -> DataFrame:
    return warehouse.read(QUARANTINE).filter(col("entidade") == entity)


def _read_rejected_labels(warehouse: Warehouse, entity: str) -> DataFrame:
    return _read_rejects(warehouse, entity).select(ROW_LABEL).distinct()


def _find_unloaded_items(warehouse: Warehouse, items: DataFrame) -> DataFrame:
    facts = warehouse.read(model.SALES).filter(col("fonte_id") == model.ONLINE)
    return lookup(items, facts.select(*_LINE_KEY), _LINE_KEY, "left_anti")


def _find_unloaded_reviews(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    facts = warehouse.read(model.REVIEWS)
    loaded = warehouse.read(model.FEEDBACK_KEYS).join(facts, "feedback_id", "left_semi")
    return df.join(loaded, "review_id", "left_anti")
