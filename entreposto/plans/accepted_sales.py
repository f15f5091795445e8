"""Sales facts aggregated per sale, for reports that need neither products nor rejects.

A fact is accepted if its product, district and customer are all known. Only the customer depends
on identity resolution, so items are priced and aggregated concurrently with it, which also leaves
far fewer rows for the customer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from entreposto.concurrency import run_concurrently
from entreposto.operators.districts import normalize_districts
from entreposto.operators.frames import union_by_name
from entreposto.operators.joins import lookup
from entreposto.operators.screening import ValidationResult
from entreposto.plans import store_items
from entreposto.plans.constellation import Constellation
from entreposto.plans.products import get_sale_prices
from entreposto.plans.sales import validate_store_rows
from entreposto.scratch import materialize
from entreposto.sources.tables import Sources
from entreposto.warehouse.model import ONLINE, STORE

_BUYER_KEY = ["fonte_id", "cliente_id_origem"]


def build_accepted_sales(sources: Sources) -> DataFrame:
    """Return ``receita`` and ``unidades`` by ``fonte_id``, ``venda_id``, ``data`` and ``distrito``.

    Each row also has the customer's surrogate key ``cliente_id`` and ``data_nascimento``.
    """
    constellation = Constellation(sources)
    totals, customers = run_concurrently(
        sources.spark,
        lambda: _compute_sale_totals(sources),
        lambda: constellation.customers,
    )
    accounts = constellation.accounts.select(
        "cliente_id_origem", "sk", col("distrito").alias("_home")
    )
    keys = _union_channels(accounts, constellation.cards).withColumnRenamed(
        "sk", "cliente_id"
    )
    buyers = lookup(
        keys, customers.select("cliente_id", "data_nascimento"), "cliente_id", "inner"
    )
    sales = lookup(totals, buyers, _BUYER_KEY, "inner")
    with_district = sales.withColumn("distrito", coalesce("distrito", "_home")).drop(
        "_home"
    )
    return with_district.dropna(subset=["distrito"])


def _union_channels(online: DataFrame, store: DataFrame) -> DataFrame:
    channels = {ONLINE: online, STORE: store}
    return union_by_name(
        df.withColumn("fonte_id", lit(channel)) for channel, df in channels.items()
    )


def _compute_sale_totals(sources: Sources) -> DataFrame:
    """Aggregate line items of known products per sale, keeping the source system's customer id."""
    prices = get_sale_prices(sources["produtos"], sources["vendas_fisicas"])
    agg_exprs = F.sum("preco").alias("receita"), count("*").alias("unidades")

    priced_items = lookup(sources["venda_produto"], prices, "produto_id", "inner")
    headers = sources["vendas"].selectExpr(
        "venda_id", "data_venda AS data", "cliente_id"
    )
    online = priced_items.groupBy("venda_id").agg(*agg_exprs).join(headers, "venda_id")

    store_rows = normalize_districts(
        validate_store_rows(sources["vendas_fisicas"]).rows, sources["geografia"]
    )
    sale_cols = ["vendas_id", "_day", "cliente_id", "distrito"]
    units = store_items.explode_items(
        ValidationResult(store_rows), sale_cols
    ).accepted.dropna(subset=[*sale_cols, "preco"])
    matched_units = lookup(units, prices.drop("preco"), "produto_id", "left_semi")
    store = matched_units.groupBy(*sale_cols).agg(*agg_exprs)
    store = store.withColumnsRenamed({"vendas_id": "venda_id", "_day": "data"})
    totals = _union_channels(online, store)
    return materialize(totals.withColumnRenamed("cliente_id", "cliente_id_origem"))
