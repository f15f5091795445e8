"""Streaming validation and deduplication of store sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from entreposto.concurrency import run_concurrently
from entreposto.functions.dates import readable_date
from entreposto.operators.districts import UNKNOWN, normalize_districts
from entreposto.operators.frames import union_by_name
from entreposto.operators.screening import REASON, ValidationResult, first_failed_rule
from entreposto.plans import store_items
from entreposto.plans.repeats import content_digest
from entreposto.sources.schemas import SCHEMAS
from entreposto.sources.tables import Sources
from entreposto.streaming.inbox import FileStreamSource
from entreposto.streaming.sinks import Sink
from entreposto.streaming.totals import maintain_running_totals
from entreposto.warehouse.quarantine import QUARANTINE, to_quarantine_records
from entreposto.warehouse.store import Warehouse

STORE_COUNTS = Sink(
    "loja_contagens",
    "distrito string, estado string, recebidas bigint, distintas bigint",
    key=("distrito", "estado"),
)
REJECTED_STORE_SALES = Sink("loja_rejeitadas", QUARANTINE.schema)
_DEDUPLICATED_SALES = Sink(
    "stg_loja_validada",
    f"{SCHEMAS['vendas_fisicas']}, {REASON} string, _district string",
)


def validate_store_sales(
    sources: Sources, warehouse: Warehouse, store_sales: FileStreamSource
) -> None:
    """Route each distinct row once to :func:`accepted_sales` or :data:`REJECTED_STORE_SALES`.

    :data:`STORE_COUNTS` tracks received and distinct row counts by district and validation status.
    Rows are deduplicated by content digest, with no limit on how late a duplicate can arrive.
    """
    raw_df = store_sales.stream()
    hashed_df = raw_df.withColumns({"row": struct("*"), "digest": content_digest()})
    reject_reason = first_failed_rule(
        {
            "bad_date": readable_date(col("data")).isNull(),
            "bad_lists": store_items.list_lengths_differ() | store_items.lists_empty(),
            "bad_district": col("distrito").isNull(),
        }
    )
    parsed_df = store_items.with_parsed_lists(
        normalize_districts(hashed_df, sources["geografia"])
    )
    district = coalesce("distrito", lit(UNKNOWN)).alias("_district")
    received_df = parsed_df.select(
        "row.*", reject_reason.alias(REASON), district, "digest"
    )
    _DEDUPLICATED_SALES.fill(warehouse, received_df.dropDuplicates(["digest"]))

    deduplicated_df = _DEDUPLICATED_SALES.stream(warehouse)
    rejected_df = to_quarantine_records(
        ValidationResult(deduplicated_df).rejects("vendas_fisicas", "linha")
    )
    key_exprs = "_district AS distrito", f"coalesce({REASON}, 'accepted') AS estado"
    count_dfs = [
        received_df.selectExpr(*key_exprs, "1 AS recebidas", "0 AS distintas"),
        deduplicated_df.selectExpr(*key_exprs, "0 AS recebidas", "1 AS distintas"),
    ]
    run_concurrently(
        warehouse.spark,
        lambda: REJECTED_STORE_SALES.fill(warehouse, rejected_df),
        lambda: maintain_running_totals(
            warehouse, STORE_COUNTS, union_by_name(count_dfs), "distrito"
        ),
    )


def accepted_sales(warehouse: Warehouse) -> DataFrame:
    return ValidationResult(_DEDUPLICATED_SALES.read(warehouse)).accepted.drop(
        "_district"
    )
