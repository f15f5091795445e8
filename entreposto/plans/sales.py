"""Sales facts: one row per sale, product and price, with surrogate keys."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, min_by

from entreposto.functions.dates import readable_date
from entreposto.operators.districts import normalize_districts
from entreposto.operators.frames import with_parsed
from entreposto.operators.joins import lookup, with_match_flag
from entreposto.operators.screening import (
    REASON,
    Rejects,
    ValidationResult,
    validate_rows,
)
from entreposto.plans import store_items
from entreposto.plans.zones import with_zone
from entreposto.warehouse.model import ONLINE, SALES, STORE

ONLINE_ENTITY = "tf_vendas_sql"
STORE_ENTITY = "tf_vendas_csv"


@dataclass(frozen=True)
class Dimensions:
    """The dimensions shared by the sales and review fact tables."""

    customers: DataFrame
    products: DataFrame
    zones: DataFrame


@dataclass(frozen=True)
class OnlineSales:
    """Online ``items`` and the validated sale ``lines`` aggregated from them."""

    items: DataFrame
    lines: ValidationResult

    @property
    def facts(self) -> DataFrame:
        return self.lines.accepted

    @property
    def rejects(self) -> Rejects:
        rejected = self.lines.traced_to(self.items, "venda_id", "produto_id")
        return rejected.rejects(ONLINE_ENTITY, "id")

    def materialized(self) -> OnlineSales:
        return replace(self, lines=self.lines.materialized())


def validate_online_sales(
    sales: DataFrame, items: DataFrame, accounts: DataFrame, dimensions: Dimensions
) -> OnlineSales:
    """Validate online sales, using catalogue prices and the purchasing account's zone.

    ``accounts`` are cleaned accounts with their ``sk``. Items with no matching sale are dropped.
    Items are aggregated to quantities first to reduce the input to every join.
    """
    lines = items.groupBy("venda_id", "produto_id").agg(count("*").alias("quantidade"))
    return OnlineSales(items, _validate_lines(lines, sales, accounts, dimensions))


def build_sale_grain_facts(
    sales: DataFrame, items: DataFrame, accounts: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Build online facts at sale grain, using each sale's first product and total item count.

    This misprices mixed baskets and is meant for reconciling with figures computed the same way.
    """
    lines = items.groupBy("venda_id").agg(
        min_by("produto_id", "id").alias("produto_id"), count("*").alias("quantidade")
    )
    return _validate_lines(lines, sales, accounts, dimensions).accepted


def _validate_lines(
    lines: DataFrame, sales: DataFrame, accounts: DataFrame, dimensions: Dimensions
) -> ValidationResult:
    customers = dimensions.customers.select("cliente_id", col("cliente_id").alias("sk"))
    buyers = with_zone(lookup(accounts, customers, "sk"), dimensions.zones)
    headers = lookup(
        sales.select("venda_id", "data_venda", "cliente_id").toDF(
            "venda_id", "data", "origem_id"
        ),
        buyers.select("origem_id", "cliente_id", "zona_id"),
        "origem_id",
    )
    prices = dimensions.products.select(
        "produto_id",
        col("preco").alias("precounitario"),
        lit(True).alias("_is_product"),
    )
    enriched_lines = lookup(
        lookup(lines, headers, "venda_id", "inner"), prices, "produto_id"
    )
    validated = validate_rows(
        enriched_lines.withColumn("fonte_id", lit(ONLINE)),
        {
            "SQL: Produto inexistente na Dimensao": isnull("_is_product"),
            "SQL: Zona inexistente": isnull("zona_id"),
            "SQL: Cliente ID nao resolvido": isnull("cliente_id"),
        },
    )
    return ValidationResult(validated.rows.select(*SALES.columns, REASON))


@dataclass(frozen=True)
class StoreSales:
    """The validated ``units`` of the store export. A sale rejected at row level yields one unit."""

    units: ValidationResult

    @property
    def rows(self) -> ValidationResult:
        """Each export row's ``linha`` and its row-level validation result."""
        first_units = self.units.rows.filter(col("posicao") == 1)
        return ValidationResult(
            first_units.select("linha", f"{store_items.REJECTED_SALE}.{REASON}")
        )

    @property
    def items(self) -> ValidationResult:
        """The items of the accepted rows."""
        return ValidationResult(
            self.units.rows.filter(isnull(store_items.REJECTED_SALE))
        )

    @property
    def facts(self) -> DataFrame:
        """Accepted items aggregated to quantities, with one row per sale, product and price."""
        return (
            self.units.accepted.groupBy(
                col("vendas_id").alias("venda_id"),
                "produto_id",
                col("_customer").alias("cliente_id"),
                col("_day").alias("data"),
                col("_zone").alias("zona_id"),
                col("preco").alias("precounitario"),
            )
            .agg(count("*").alias("quantidade"), lit(STORE).alias("fonte_id"))
            .select(*SALES.columns)
        )

    @property
    def rejects(self) -> tuple[Rejects, Rejects]:
        return (
            store_items.get_rejected_sales(self.units).rejects(STORE_ENTITY, "linha"),
            self.items.rejects(STORE_ENTITY, "linha", "posicao"),
        )

    def materialized(self) -> StoreSales:
        return StoreSales(self.units.materialized())


def validate_store_rows(store_sales: DataFrame) -> ValidationResult:
    """Add the parsed lists and date (``_day``), and reject invalid dates or unequal list lengths."""
    parsed = with_parsed(
        store_items.with_parsed_lists(store_sales), _day=readable_date(col("data"))
    )
    return validate_rows(
        parsed,
        {
            "CSV: Data Nula ou Invalida (Pre-Explode)": isnull("_day"),
            store_items.UNEQUAL_LISTS: store_items.list_lengths_differ(),
        },
    )


def validate_store_sales(
    store_sales: DataFrame,
    geography: DataFrame,
    cards: DataFrame,
    dimensions: Dimensions,
) -> StoreSales:
    """Validate store sales, using the price paid and the zone of each row's district.

    ``cards`` is the store card crosswalk. It grows with the number of customers, so it is joined
    after the lists are exploded, which keeps the lists out of the shuffle.
    """
    customers = dimensions.customers.select(col("cliente_id").alias("sk"))
    card_holders = lookup(cards, customers, "sk", "left_semi").select(
        col("cliente_id_origem").alias("cliente_id"), col("sk").alias("_customer")
    )
    validated_rows = validate_store_rows(store_sales).rows.withColumn(
        "_written", col("distrito")
    )
    rows_with_zone = (
        with_zone(normalize_districts(validated_rows, geography), dimensions.zones)
        .withColumn("distrito", col("_written"))
        .select(*validated_rows.columns, col("zona_id").alias("_zone"))
    )
    sale_columns = [
        "linha",
        "vendas_id",
        "data",
        "cliente_id",
        "distrito",
        "_day",
        "_zone",
    ]
    units = lookup(
        store_items.explode_items(ValidationResult(rows_with_zone), sale_columns).rows,
        card_holders,
        "cliente_id",
    )
    validated_units = validate_rows(
        with_match_flag(units, dimensions.products, "produto_id", "_is_product"),
        {
            "CSV: Cliente inexistente na Dimensao": isnull("_customer"),
            "CSV: Distrito invalido": isnull("_zone"),
            "CSV: Produto desconhecido": ~col("_is_product"),
            "CSV: Preco ou venda em falta": isnull("preco") | isnull("vendas_id"),
        },
    )
    return StoreSales(validated_units)
