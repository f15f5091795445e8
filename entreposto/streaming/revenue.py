"""Compute weekly online revenue per district from separate sales and item streams."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import col, floor, trunc

from entreposto.functions.dates import week_start
from entreposto.functions.numbers import AMOUNT_TYPE
from entreposto.operators.frames import union_by_name
from entreposto.plans.sold_units import with_buyer_district
from entreposto.sources.tables import Sources
from entreposto.streaming.inbox import FileStreamSource
from entreposto.streaming.sinks import Sink
from entreposto.streaming.state import RunningAggregate
from entreposto.streaming.totals import maintain_running_totals
from entreposto.warehouse.store import Warehouse

_REVENUE_SCHEMA = "semana date, distrito string, unidades bigint, receita decimal(38,2)"
WEEKLY_REVENUE = Sink("receita_semanal", _REVENUE_SCHEMA, key=("semana", "distrito"))
_EVICTED_REVENUE = Sink("receita_libertada", _REVENUE_SCHEMA)

_SALES_PER_BUCKET = 1024


def track_weekly_revenue(
    sources: Sources,
    warehouse: Warehouse,
    sales: FileStreamSource,
    items: FileStreamSource,
) -> None:
    """Add each item to :data:`WEEKLY_REVENUE` as soon as both it and its sale have arrived.

    Items that arrive before their sale are buffered in state as one total per sale. Once emitted,
    their totals are evicted, and only the sale's week and district are retained to match
    late-arriving items. Output is pre-aggregated by week and district, so no file stores a row
    per sale.
    """
    sales_with_week = sales.stream().withColumn("semana", week_start("data_venda"))
    sale_headers = with_buyer_district(
        sales_with_week, sources["clientes"], sources["geografia"]
    )
    items_with_product = items.stream().join(sources["produtos"], "produto_id")
    item_revenue = items_with_product.selectExpr(
        "venda_id", "1L AS unidades", f"produto_preco::{AMOUNT_TYPE} AS receita"
    )

    aggregations = {
        "semana": "max",
        "distrito": "max",
        "unidades": "sum",
        "receita": "sum",
    }
    basket_aggregate = RunningAggregate(
        ["venda_id"],
        aggregations,
        forget=_drop_evicted_items,
        condense=_aggregate_by_week_and_district,
    )
    updates = basket_aggregate.updates(
        union_by_name([sale_headers, item_revenue]),
        floor(col("venda_id") / _SALES_PER_BUCKET),
    )
    _EVICTED_REVENUE.fill(warehouse, updates.dropna(subset=["semana", "unidades"]))
    maintain_running_totals(
        warehouse,
        WEEKLY_REVENUE,
        _EVICTED_REVENUE.stream(warehouse),
        trunc("semana", "month"),
    )


def _aggregate_by_week_and_district(baskets: pa.Table) -> pa.Table:
    aggregations = {"venda_id": "max", "unidades": "sum", "receita": "sum"}
    groups = baskets.group_by(list(WEEKLY_REVENUE.key), use_threads=False)
    return groups.aggregate([*aggregations.items()]).rename_columns(
        [*WEEKLY_REVENUE.key, *aggregations]
    )


def _drop_evicted_items(baskets: pa.Table) -> pa.Table:
    is_unmatched = baskets["semana"].is_null()
    for column_name in ("unidades", "receita"):
        unmatched_totals = pc.if_else(is_unmatched, baskets[column_name], None)
        baskets = baskets.set_column(
            baskets.column_names.index(column_name), column_name, unmatched_totals
        )
    return baskets
