"""Incremental warehouse load driven by incoming sales and reviews instead of by date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from entreposto.concurrency import run_concurrently
from entreposto.operators.joins import prefilter_by_key
from entreposto.operators.survivorship import get_first_per_key
from entreposto.plans.extracts import items_of
from entreposto.plans.load import Loader, has_store_history
from entreposto.scratch import materialize
from entreposto.sources.tables import Sources
from entreposto.streaming.inbox import FileStreamSource
from entreposto.warehouse import model
from entreposto.warehouse.store import Warehouse


def load_arrivals(
    sources: Sources,
    warehouse: Warehouse,
    sales: FileStreamSource,
    reviews: FileStreamSource,
    refresh_members: bool = True,
) -> None:
    """Load every streamed sale and review exactly once, no matter how late it arrives.

    The customer, product and zone dimensions are loaded from ``sources`` before any facts. Disable
    ``refresh_members`` if they have not changed. The first call also loads the store history.
    """
    is_initial_load = not has_store_history(warehouse)
    loader = Loader(
        sources, warehouse, needs_members=is_initial_load or refresh_members
    )

    def load_sales(batch_df: DataFrame, batch_name: str) -> None:
        headers = _deduplicate_arrivals(batch_df, "venda_id")
        min_sale_date = headers.agg(F.min("data_venda")).first()[0]
        items = materialize(items_of(headers, sources["venda_produto"]))
        loader.load_online_sales(headers, items, batch_name, since=min_sale_date)

    def load_reviews(batch_df: DataFrame, batch_name: str) -> None:
        loader.load_reviews(_deduplicate_arrivals(batch_df, "review_id"), batch_name)

    run_concurrently(
        warehouse.spark,
        loader.load_store_sales if is_initial_load else lambda: loader.members,
        lambda: sales.load_into(warehouse, model.SALES, load_sales),
        lambda: reviews.load_into(warehouse, model.REVIEWS, load_reviews),
    )


def _deduplicate_arrivals(df: DataFrame, key: str) -> DataFrame:
    """Keep the earliest arrival for each key, avoiding a rewrite of rows without duplicates."""
    duplicate_keys = materialize(df.groupBy(key).count().filter("count > 1"))
    if duplicate_keys.isEmpty():
        return df
    possible_duplicates, unique_rows = prefilter_by_key(df, duplicate_keys, key)
    return unique_rows.unionByName(
        materialize(get_first_per_key(possible_duplicates, [key], struct("chegada")))
    )
