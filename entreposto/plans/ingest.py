"""Ingest exported files into staging tables and conform them to the source table schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from entreposto.concurrency import run_concurrently
from entreposto.functions.contacts import clean_nif
from entreposto.functions.dates import readable_date
from entreposto.functions.numbers import integer_part, price
from entreposto.functions.strings import normalize_text, null_if_in
from entreposto.operators.frames import with_parsed
from entreposto.operators.joins import with_match_flag
from entreposto.operators.numbering import number_rows
from entreposto.operators.screening import Rejects, ValidationResult, validate_rows
from entreposto.operators.survivorship import get_first_per_key
from entreposto.plans.products import conform_online_products
from entreposto.scratch import materialize
from entreposto.sources.columns import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, STORE_COLUMNS
from entreposto.sources.delimited import parse_csv
from entreposto.sources.documents import ParsedDocuments, read_review_arrays
from entreposto.sources.files import read_lines
from entreposto.sources.schemas import STORE_FIELDS
from entreposto.sources.tables import Sources
from entreposto.warehouse.model import PRODUCTS, Table
from entreposto.warehouse.quarantine import quarantine_rejects
from entreposto.warehouse.store import Warehouse

STAGED_STORE_FILES = Table(
    "stg_ficheiros_loja",
    ", ".join(f"{name} string" for name in ("ficheiro", *STORE_FIELDS)),
)
STAGED_CUSTOMER_FILES = Table(
    "stg_ficheiros_clientes",
    "ficheiro string, cliente_id bigint, nome string, nif bigint, email string, "
    "data_nascimento date, genero string, concelho string, distrito string",
)
STAGED_REVIEW_FILES = Table(
    "stg_ficheiros_reviews",
    "ficheiro string, review_id string, email string, id_produto bigint, data string, "
    "review string, rating string",
)


def stage_store_files(
    warehouse: Warehouse, lines: DataFrame, batch: str | None = None
) -> None:
    """Stage store export lines as strings and quarantine malformed lines."""
    records = parse_csv(lines, STORE_COLUMNS)
    rejects = _get_line_rejects("ficheiros_loja", records)
    _stage(warehouse, STAGED_STORE_FILES, records.accepted, batch, *rejects)


def stage_customer_files(
    warehouse: Warehouse, lines: DataFrame, batch: str | None = None
) -> None:
    """Stage customer exports in a common typed schema. Quarantine lines without a customer id."""
    records = parse_csv(lines, CUSTOMER_COLUMNS)
    customer_id = integer_part(col("cliente_id"))
    validated = validate_rows(
        records.accepted, {"CSV: Cliente sem ID": customer_id.isNull()}
    )
    typed = validated.accepted.withColumns(
        {
            "cliente_id": customer_id,
            "nif": clean_nif(col("nif")),
            "email": null_if_in(normalize_text(col("email")), [""]),
            "data_nascimento": readable_date(col("data_nascimento")),
        }
    )
    rejects = _get_line_rejects("ficheiros_clientes", records, validated)
    _stage(warehouse, STAGED_CUSTOMER_FILES, typed, batch, *rejects)


def stage_review_files(
    warehouse: Warehouse, documents: ParsedDocuments, batch: str | None = None
) -> None:
    """Stage review exports and quarantine parse failures."""
    _stage(warehouse, STAGED_REVIEW_FILES, documents.reviews, batch, documents.rejects)


def merge_product_files(
    warehouse: Warehouse, lines: DataFrame, batch: str | None = None
) -> DataFrame:
    """Insert new products into the product dimension, using the first exported line of each.

    Returns the dimension, with ``inserido`` true for rows inserted by this call. Existing products
    are never updated, so the merge is idempotent.
    """
    existing = warehouse.read(PRODUCTS)
    records = parse_csv(lines, PRODUCT_COLUMNS)
    typed = with_parsed(
        records.accepted.drop("texto"),
        produto_id=integer_part(col("produto_id")),
        produto_preco=price(col("produto_preco")),
    ).dropna(subset=["produto_id"])
    deduplicated = get_first_per_key(typed, ["produto_id"], struct("ficheiro", "linha"))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.insert_new(
            PRODUCTS, conform_online_products(deduplicated), batch
        ),
        lambda: quarantine_rejects(
            warehouse, *_get_line_rejects("ficheiros_produtos", records)
        ),
    )
    merged = with_match_flag(
        warehouse.read(PRODUCTS), existing, "produto_id", "_was_stored"
    )
    return merged.select(*PRODUCTS.columns, (~col("_was_stored")).alias("inserido"))


def with_file_sources(
    sources: Sources,
    warehouse: Warehouse,
    store_csv: str | None = None,
    review_json: str | None = None,
) -> Sources:
    """Override store sales, reviews or both with file sources, read only when a load needs them."""
    spark, loaders = sources.spark, {}
    if store_csv:
        loaders["vendas_fisicas"] = lambda: ingest_store_sales(
            warehouse, read_lines(spark, store_csv)
        )
    if review_json:
        loaders["reviews"] = lambda: ingest_reviews(
            warehouse, read_review_arrays(spark, review_json)
        )
    return sources.replacing(**loaders)


def ingest_store_sales(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Convert store exports to the ``vendas_fisicas`` schema, numbered by file name and line."""
    records = parse_csv(lines, STORE_COLUMNS)
    quarantine_rejects(warehouse, *_get_line_rejects("ficheiros_loja", records))
    sales = records.accepted.select(
        "ficheiro", col("linha").alias("_in_file"), *STORE_FIELDS
    )
    sales = number_rows(sales, ["ficheiro", "_in_file"], "linha").rows
    id_columns = {name: integer_part(col(name)) for name in ("vendas_id", "cliente_id")}
    return sales.withColumns(id_columns).select("linha", *STORE_FIELDS)


def ingest_reviews(warehouse: Warehouse, documents: ParsedDocuments) -> DataFrame:
    """Convert review exports to the ``reviews`` schema, keeping the first file's row per id."""
    validated = validate_rows(
        documents.reviews, {"JSON: Review sem ID": col("review_id").isNull()}
    )
    missing_id_rejects = validated.rejects(documents.rejects.entity, "ficheiro")
    quarantine_rejects(warehouse, documents.rejects, missing_id_rejects)
    by_file_then_content = struct(*validated.accepted.columns)
    deduplicated = get_first_per_key(
        validated.accepted, ["review_id"], by_file_then_content
    )
    return materialize(deduplicated.drop("ficheiro"))


def _get_line_rejects(entity: str, *results: ValidationResult) -> list[Rejects]:
    return [result.rejects(entity, "ficheiro", "linha") for result in results]


def _stage(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    batch: str | None,
    *rejects: Rejects,
) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(table, df, batch),
        lambda: quarantine_rejects(warehouse, *rejects),
    )
