"""Reports of potentially duplicated or incorrectly merged customers, for manual review."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    min_by,
    struct,
    when,
)

from entreposto.functions.strings import normalize_text
from entreposto.operators.frames import union_by_name
from entreposto.operators.graph import connected_components
from entreposto.operators.identity import EMAIL, KEYS, NIF, with_identity_keys
from entreposto.operators.joins import lookup
from entreposto.operators.similarity import find_similar_pairs
from entreposto.operators.survivorship import with_first_occurrence
from entreposto.scratch import materialize

MIN_NAME_LENGTH = 5


def find_identity_conflicts(records: DataFrame) -> DataFrame:
    """Find NIFs and emails that map to more than one ``sk`` in the resolved ``records``."""
    identifiers = create_map(
        lit("nif"), col(NIF).cast("string"), lit("email"), col(EMAIL)
    )
    return (
        records.select(explode(identifiers).alias("key_type", "key_value"), "sk")
        .dropna()
        .groupBy("key_type", "key_value", "sk")
        .count()
        .groupBy("key_type", "key_value")
        .agg(
            count("*").alias("sks"),
            F.min("sk").alias("sk_minimo"),
            F.sum("count").alias("linhas"),
        )
        .filter(col("sks") > 1)
    )


def find_linked_groups(records: DataFrame) -> DataFrame:
    """Group records into connected components linked by shared NIFs and emails.

    Returns each record's ``fonte_id`` and ``origem_id``, those of its group's first record, and the
    group size (``tamanho``). Each identifier is represented by its first record, and only records
    that link two representatives create an edge, so an identifier shared by millions adds one node.
    """
    # Pack (channel, id) into one order-preserving number, so min aggregations need no sort.
    id_range = lit(Decimal(2**64))
    df = materialize(
        records.withColumn("record", col("fonte_id") * id_range + col("origem_id"))
    )
    for key, endpoint_col in zip(KEYS, "ab"):
        df = with_first_occurrence(df, key, "record", endpoint_col)
        df = df.withColumn(
            endpoint_col, when(isnotnull(key), coalesce(endpoint_col, "record"))
        )
    df = materialize(df.withColumn("node", coalesce("a", "b", "record")).drop(*KEYS))
    members = lookup(df, connected_components(df), "node").withColumn(
        "group", coalesce("parent", "node")
    )
    groups = members.groupBy("group").agg(
        F.min("fonte_id").alias("grupo_fonte"),
        min_by("origem_id", "record").alias("grupo_origem"),
        count("*").alias("tamanho"),
    )
    return lookup(
        members.select("fonte_id", "origem_id", "group"), groups, "group"
    ).drop("group")


def find_fuzzy_matches(accounts: DataFrame) -> DataFrame:
    """Find account pairs with identical or similar names but no shared identifier.

    Birth date and municipality are the blocking keys. Each distinct name is matched once, however
    many accounts have it. Candidates that share a NIF or email are then pruned in bulk by their most
    frequent identifier (``circle``) before being expanded into account pairs.
    """
    blocking_keys = ["data_nascimento", "concelho"]
    eligible_accounts = accounts.filter(col("concelho") != "")
    candidate_blocks = (
        eligible_accounts.groupBy(*blocking_keys).count().filter(col("count") > 1)
    )
    records = materialize(
        with_identity_keys(
            lookup(eligible_accounts, candidate_blocks, blocking_keys, "left_semi")
        )
        .select(
            *blocking_keys,
            normalize_text(col("nome")).alias("name"),
            "cliente_id",
            *KEYS,
        )
        .filter(length("name") >= MIN_NAME_LENGTH)
    )
    name_pairs = union_by_name(
        [
            find_similar_pairs(records, blocking_keys, "name").toDF(
                *blocking_keys, "name", "other_name", "distancia"
            ),
            records.select(*blocking_keys, "name", col("name").alias("other_name"))
            .distinct()
            .withColumn("distancia", lit(0)),
        ]
    )
    records = _with_most_shared_identifier(records, blocking_keys)
    other_records = records.withColumnsRenamed(
        {"name": "other_name", "cliente_id": "other_id", "values": "other_values"}
    )
    identifier_groups = other_records.select(
        *blocking_keys, "other_name", "circle"
    ).distinct()
    candidates = lookup(
        records.drop("circle"), name_pairs, [*blocking_keys, "name"], "inner"
    )
    candidates = lookup(
        candidates, identifier_groups, [*blocking_keys, "other_name"], "inner"
    ).filter(~array_contains("values", col("circle")))
    customer_id = col("cliente_id")
    other_id = col("other_id")
    return (
        lookup(
            candidates, other_records, [*blocking_keys, "other_name", "circle"], "inner"
        )
        .filter(~arrays_overlap("values", "other_values"))
        .filter((col("distancia") > 0) | (customer_id < other_id))
        .select(
            least(customer_id, other_id).alias("cliente_a"),
            greatest(customer_id, other_id).alias("cliente_b"),
            "distancia",
        )
    )


def _with_most_shared_identifier(
    accounts: DataFrame, blocking_keys: list[str]
) -> DataFrame:
    """Add each account's identifiers (``values``) and the one most frequent in its block (``circle``)."""
    prefixed_identifiers = [
        concat(lit(f"{key}:"), col(key).cast("string")) for key in KEYS
    ]
    df = accounts
    for key in KEYS:
        key_counts = accounts.groupBy(*blocking_keys, key).agg(
            count("*").alias(f"_sharing_{key}")
        )
        df = lookup(df, key_counts, [*blocking_keys, key])
    most_frequent = greatest(
        *(
            struct(col(f"_sharing_{key}").alias("sharing"), value.alias("value"))
            for key, value in zip(KEYS, prefixed_identifiers)
        )
    )
    identifiers = array_compact(array(*prefixed_identifiers)).alias("values")
    group_key = coalesce(most_frequent["value"], lit("none")).alias("circle")
    return materialize(
        df.select(*blocking_keys, "name", "cliente_id", identifiers, group_key)
    )
