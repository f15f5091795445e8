"""Cleaning and merging of online accounts and store sale rows into one record per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, least, lit, min_by, when

from entreposto.functions.contacts import (
    clean_email,
    clean_nif,
    usable_email,
    usable_nif,
)
from entreposto.functions.dates import day_first_date
from entreposto.functions.strings import clip, full_name, null_if_in
from entreposto.operators.districts import UNKNOWN, normalize_districts
from entreposto.operators.frames import union_by_name
from entreposto.operators.identity import EMAIL, NIF
from entreposto.operators.joins import lookup
from entreposto.operators.screening import (
    REASON,
    Rejects,
    ValidationResult,
    validate_rows,
)
from entreposto.operators.survivorship import first_non_null, merge_with_precedence
from entreposto.sources.tables import Sources
from entreposto.warehouse.model import CUSTOMERS, ONLINE, STORE

# Default values for missing dimension attributes.
DEFAULTS = {"email": "n/a", "genero": UNKNOWN, "distrito": UNKNOWN}

# Required columns for store-only customers.
_REQUIRED_IN_STORE = ("nome", "distrito", "data_nascimento", "genero")


def get_raw_records(sources: Sources) -> tuple[DataFrame, DataFrame]:
    """Return the raw online accounts and store rows, each keyed by ``origem_id``."""
    return (
        sources["clientes"].withColumnRenamed("cliente_id", "origem_id"),
        sources["vendas_fisicas"].withColumnRenamed("linha", "origem_id"),
    )


def union_channels(online: DataFrame, store: DataFrame, *columns: str) -> DataFrame:
    """Union ``columns`` from both channels, keyed by ``fonte_id`` and ``origem_id``."""
    return union_by_name(
        df.select(lit(channel).alias("fonte_id"), "origem_id", *columns)
        for channel, df in ((ONLINE, online), (STORE, store))
    )


def clean_records(sources: Sources, whole_names: bool = False) -> DataFrame:
    """Clean both channels' records. Names are truncated to fit the model unless ``whole_names``."""
    online = clean_accounts(sources["clientes"], sources["geografia"], whole_names)
    store = clean_store_buyers(
        sources["vendas_fisicas"], sources["geografia"], whole_names
    )
    return union_channels(
        online, store, *online.drop("origem_id", "cliente_id_origem").columns
    )


def clean_accounts(
    accounts: DataFrame, geography: DataFrame, whole_names: bool = False
) -> DataFrame:
    """Normalize online accounts into customer records keyed by ``origem_id``."""
    name = null_if_in(col("nome"))
    return _records(
        normalize_districts(accounts, geography),
        source_id="cliente_id",
        name=name if whole_names else clip(name),
        birth=col("data_nascimento"),
        gender=null_if_in(col("genero")),
    )


def clean_store_buyers(
    store_sales: DataFrame, geography: DataFrame, whole_names: bool = False
) -> DataFrame:
    """Normalize each store row's buyer into a customer record keyed by ``origem_id``."""
    name = full_name(col("primeiro_nome"), col("ultimo_nome"))
    return _records(
        normalize_districts(store_sales, geography),
        source_id="linha",
        name=name if whole_names else clip(name),
        birth=day_first_date(col("data_nascimento")),
        gender=null_if_in(col("genero"), ["", "nan"]),
    )


def _records(
    df: DataFrame, source_id: str, name: Column, birth: Column, gender: Column
) -> DataFrame:
    nif, email = col("nif"), col("email")
    return df.select(
        col(source_id).alias("origem_id"),
        col("cliente_id").alias("cliente_id_origem"),
        name.alias("nome"),
        clean_email(email).alias("email"),
        birth.alias("data_nascimento"),
        clean_nif(nif).alias("nif"),
        gender.alias("genero"),
        "distrito",
        usable_nif(nif).alias(NIF),
        usable_email(email).alias(EMAIL),
    )


def _merge_records(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge records per surrogate key, taking each field's first non-null value and the max NIF."""
    fields = ("nome", "email", "data_nascimento", "genero", "distrito")
    return records.groupBy(col("sk").alias("cliente_id")).agg(
        *(first_non_null(name, col("origem_id")) for name in fields),
        F.max("nif").alias("nif"),
        *extra_aggs,
    )


def online_customers(accounts: DataFrame) -> ValidationResult:
    """Merge resolved accounts. Defaults are applied last so they never override a real value."""
    customers = _merge_records(accounts).select(*CUSTOMERS.columns).fillna(DEFAULTS)
    return validate_rows(customers, {"Cliente SQL incompleto": col("nome").isNull()})


def store_customers(buyers: DataFrame) -> ValidationResult:
    """Merge resolved store buyers and set each record's load action in ``acao``.

    Complete records are kept. An incomplete record is skipped if the customer existed before the
    store rows were resolved (its sales are still accepted), and is quarantined otherwise.
    """
    customers = _merge_records(buyers, bool_or(col("via") == "new").alias("_is_new"))
    is_complete = least(*(col(name).isNotNull() for name in _REQUIRED_IN_STORE))
    action = (
        when(is_complete, "keep")
        .when(col("_is_new"), "quarantine")
        .otherwise("skip_update")
    )
    return validate_rows(
        customers.select(*CUSTOMERS.columns, action.alias("acao")),
        {"CSV: Cliente NOVO incompleto": col("acao") == "quarantine"},
    )


def get_online_rejects(online: ValidationResult) -> Rejects:
    return online.rejects("dim_cliente_sql", "cliente_id")


def get_store_rejects(store: ValidationResult) -> Rejects:
    return store.rejects("dim_cliente_csv", "cliente_id")


def build_customer_dimension(
    online: ValidationResult, store: ValidationResult
) -> DataFrame:
    """Combine accepted online customers with complete store records. Online takes precedence."""
    complete_store = (
        store.rows.filter(col("acao") == "keep").drop("acao", REASON).fillna(DEFAULTS)
    )
    return merge_with_precedence(online.accepted, complete_store, "cliente_id")


def build_account_crosswalk(accounts: DataFrame) -> DataFrame:
    return accounts.select(lit(ONLINE).alias("fonte_id"), "cliente_id_origem", "sk")


def build_card_crosswalk(buyers: DataFrame, store: ValidationResult) -> DataFrame:
    """Map each store card to the surrogate key of its first row with a non-quarantined customer.

    A card's rows may resolve to several keys, and joining to all of them would duplicate its sales.
    """
    quarantined = store.rejected.select(col("cliente_id").alias("sk"))
    return (
        lookup(
            buyers.dropna(subset=["cliente_id_origem"]), quarantined, "sk", "left_anti"
        )
        .groupBy("cliente_id_origem")
        .agg(min_by("sk", "origem_id").alias("sk"))
        .select(lit(STORE).alias("fonte_id"), "cliente_id_origem", "sk")
    )
