"""Units sold in both channels, before identity resolution. Used as input to the sales reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from entreposto.functions.numbers import PRICE_TYPE
from entreposto.operators.districts import UNKNOWN, normalize_districts
from entreposto.operators.joins import lookup
from entreposto.plans import store_items
from entreposto.plans.products import with_category
from entreposto.plans.sales import validate_store_rows
from entreposto.sources.tables import Sources
from entreposto.warehouse.model import ONLINE, STORE


@dataclass(frozen=True)
class SoldUnits:
    """Online items of known sales and products at catalogue price, and complete store items.

    If ``located`` is set, rows include the buyer's ``distrito``, which requires a join to accounts.
    """

    sources: Sources
    located: bool = False

    def per_unit(self) -> DataFrame:
        """Return one row per unit with its source, sale, date, product and ``preco``."""
        online = lookup(self._priced_items(), self._online_sales(), "venda_id", "inner")
        online = online.withColumns({"origem_id": col("id"), "posicao": lit(1)})
        store = self._store_items().withColumnRenamed("linha", "origem_id")
        columns = ["fonte_id", "origem_id", "posicao", *self._sale, "produto_id"]
        typed_price = col("preco").cast(PRICE_TYPE)
        return online.select(*columns, typed_price).unionByName(
            store.select(*columns, typed_price)
        )

    def per_sale(self) -> DataFrame:
        """Return ``receita`` and ``unidades`` per sale and date (and district, if ``located``)."""
        return self.per_online_sale().unionByName(self.per_store_sale())

    def per_online_sale(self) -> DataFrame:
        """Return exactly one row per sale. Items are aggregated first, so the join is one-to-one."""
        return _aggregate_totals(self._priced_items(), ["venda_id"]).join(
            self._online_sales(), "venda_id"
        )

    def per_store_sale(self) -> DataFrame:
        """Return sale totals. A sale exported with several dates or districts has a row for each."""
        return _aggregate_totals(self._store_items(), ["fonte_id", *self._sale])

    @property
    def _sale(self) -> list[str]:
        return ["venda_id", "data", *(["distrito"] if self.located else [])]

    def _priced_items(self) -> DataFrame:
        prices = self.sources["produtos"].withColumnRenamed("produto_preco", "preco")
        return lookup(self.sources["venda_produto"], prices, "produto_id", "inner")

    def _online_sales(self) -> DataFrame:
        sales = self.sources["vendas"].withColumnRenamed("data_venda", "data")
        if self.located:
            sales = with_buyer_district(
                sales, self.sources["clientes"], self.sources["geografia"]
            )
        return sales.select(lit(ONLINE).alias("fonte_id"), *self._sale)

    def _store_items(self) -> DataFrame:
        sales = self.sources["vendas_fisicas"].dropna(subset=["vendas_id"])
        if self.located:
            sales = normalize_districts(sales, self.sources["geografia"]).fillna(
                {"distrito": UNKNOWN}
            )
        sale_columns = ["linha", "vendas_id", "_day", "distrito"]
        items = store_items.explode_items(
            validate_store_rows(sales), sale_columns
        ).accepted
        items = items.withColumnsRenamed({"vendas_id": "venda_id", "_day": "data"})
        return items.dropna(subset=["produto_id", "preco"]).withColumn(
            "fonte_id", lit(STORE)
        )


def get_online_items_with_category(sources: Sources) -> DataFrame:
    """Return the items of known online sales, with the sale columns and product ``categoria``."""
    items = lookup(sources["venda_produto"], sources["vendas"], "venda_id", "inner")
    return with_category(items, sources["produtos"])


def with_buyer_district(
    sales: DataFrame, accounts: DataFrame, geography: DataFrame
) -> DataFrame:
    """Add the normalized ``distrito`` of each online sale's account, defaulting to ``UNKNOWN``."""
    districts = normalize_districts(accounts, geography).select(
        "cliente_id", "distrito"
    )
    return lookup(sales, districts, "cliente_id").fillna({"distrito": UNKNOWN})


def _aggregate_totals(units: DataFrame, keys: list[str]) -> DataFrame:
    return units.groupBy(*keys).agg(
        F.sum("preco").alias("receita"), count("*").alias("unidades")
    )
