"""Jobs for customer data cleaning and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from entreposto.marts import duplicates
from entreposto.operators.districts import UNKNOWN, normalize_districts
from entreposto.operators.identity import KEYS, with_identity_keys
from entreposto.plans import account_edits, customers
from entreposto.plans.identities import Identities
from entreposto.sources.tables import Sources
from entreposto.warehouse.keys import KeyStore
from entreposto.warehouse.store import Warehouse


def repair_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the normalized district and match method for each online account and store sale."""
    sources = Sources.parquet(spark, source_dir)
    online, store = (
        normalize_districts(df, sources["geografia"])
        for df in customers.get_raw_records(sources)
    )
    online = online.fillna({"distrito": UNKNOWN})
    return customers.union_channels(online, store, "distrito", "metodo")


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean and cast the customer fields of online accounts and store sales to a common schema."""
    return customers.clean_records(Sources.parquet(spark, source_dir)).drop(*KEYS)


def resolve_identity_online(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign online accounts a surrogate key by NIF, then email, registering both for every row."""
    accounts = Identities(Sources.parquet(spark, source_dir)).accounts
    return accounts.select(col("origem_id").alias("cliente_id"), "sk", "via")


def resolve_identity_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign a surrogate key to each store row. Only unmatched rows create a new customer."""
    buyers = Identities(Sources.parquet(spark, source_dir)).buyers
    return buyers.select(col("origem_id").alias("linha"), "sk", "via")


def resolve_identity_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign a surrogate key to each review's author and flag existing customers."""
    identities = Identities(Sources.parquet(spark, source_dir))
    identities.resolve("buyers")
    is_existing = col("sk") <= identities.keys.counter
    return identities.authors.select(
        "review_id", "sk", "via", is_existing.alias("conhecido")
    )


def identity_registry(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Register customers from all three sources and return the stored NIFs, emails and counter."""
    warehouse = Warehouse(spark, warehouse_dir)
    Identities(Sources.parquet(spark, source_dir), warehouse).resolve("authors")
    return KeyStore(warehouse).listing()


def identity_registry_update(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Register the accounts, then resolve the edits that change a NIF or an email."""
    sources = Sources.parquet(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    accounts = Identities(sources, warehouse).accounts
    edits = sources["clientes_alteracoes"]
    return account_edits.apply_account_edits(KeyStore(warehouse), accounts, edits)


def stub_missing_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reserve surrogate keys for online buyers who are missing from the customer snapshot."""
    sources = Sources.parquet(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    Identities(sources, warehouse).resolve("accounts")
    sale_ids_with_items = sources["venda_produto"].select("venda_id").distinct()
    sales = sources["vendas"].join(sale_ids_with_items, "venda_id", "left_semi")
    return account_edits.add_stub_customers(
        KeyStore(warehouse), sources["clientes"], sales
    )


def identity_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the NIFs and emails that map to more than one customer."""
    identities = Identities(Sources.parquet(spark, source_dir))
    return duplicates.find_identity_conflicts(
        identities.accounts.unionByName(identities.buyers)
    )


def identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find connected components of records sharing keys, to show merges that resolution skips."""
    records = map(
        with_identity_keys,
        customers.get_raw_records(Sources.parquet(spark, source_dir)),
    )
    return duplicates.find_linked_groups(customers.union_channels(*records, *KEYS))


def customer_near_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find pairs of likely duplicate accounts that share neither NIF nor email."""
    return duplicates.find_fuzzy_matches(Sources.parquet(spark, source_dir)["clientes"])
