"""Customer identity resolution: mapping tax numbers (NIFs) and emails to surrogate keys.

Each resolver is equivalent to processing records sequentially against a registry: match on NIF,
then on email, and otherwise assign the next key. They differ in how they update the registry.
Keys never merge, so this is not connected components: the records ``(1, a) (2, b) (1, b)`` get
the keys 1, 2, 1.

Input records have ``nif_key`` and ``email_key`` (see :func:`with_identity_keys`). The output adds
``sk`` and the match method ``via``, which is ``nif``, ``email`` or ``new``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    max_by,
    min_by,
    when,
)

from entreposto.functions.contacts import usable_email, usable_nif
from entreposto.operators.claims import match_greedily
from entreposto.operators.frames import create_empty_df, union_by_name, with_parsed
from entreposto.operators.graph import find_roots
from entreposto.operators.joins import lookup, prefilter_by_key
from entreposto.operators.numbering import number_rows
from entreposto.operators.sequences import link_rows, order_blocks
from entreposto.scratch import materialize

NIF = "nif_key"
EMAIL = "email_key"
KEYS = (NIF, EMAIL)
# The ``via`` value of a key reserved for a late-arriving record.
RESERVED = "reserved"


@dataclass(frozen=True)
class Registry:
    """Lookup tables ``(nif_key, sk)`` and ``(email_key, sk)``, and the last assigned key.

    The counter can exceed every registered key, as records without usable values also consume keys.
    """

    nifs: DataFrame
    emails: DataFrame
    counter: int

    @classmethod
    def empty(cls, spark: SparkSession, counter: int = 0) -> Registry:
        return cls(
            create_empty_df(spark, f"{NIF} bigint, sk bigint"),
            create_empty_df(spark, f"{EMAIL} string, sk bigint"),
            counter,
        )

    def near(self, records: DataFrame) -> Registry:
        """Prefilter to the entries that ``records`` may match, to avoid shuffling the rest."""

        def prefilter_entries(table: DataFrame, key: str) -> DataFrame:
            return (
                prefilter_by_key(table, records, key).candidates
                if key in records.columns
                else table
            )

        return Registry(
            prefilter_entries(self.nifs, NIF),
            prefilter_entries(self.emails, EMAIL),
            self.counter,
        )

    def after(self, resolution: Resolution) -> Registry:
        """Return a new registry with the entries from ``resolution`` upserted."""
        updates, emails = resolution.learned, self.emails
        if resolution.replaces_emails:
            emails = emails.join(updates.emails, EMAIL, "left_anti")
        return Registry(
            self.nifs.unionByName(updates.nifs),
            emails.unionByName(updates.emails),
            updates.counter,
        )


@dataclass(frozen=True)
class Resolution:
    """Records with their ``sk`` and ``via``, and the registry entries they added or changed."""

    rows: DataFrame
    learned: Registry
    replaces_emails: bool = False


# Takes records, the name of the column that orders them, and the registry.
Resolver = Callable[[DataFrame, str, Registry], Resolution]


def with_identity_keys(rows: DataFrame) -> DataFrame:
    """Add normalized match keys derived from the raw ``nif`` and ``email`` columns."""
    return with_parsed(
        rows,
        **{
            NIF: usable_nif(col("nif").cast("string")),
            EMAIL: usable_email(col("email")),
        },
    )


def resolve_learning(records: DataFrame, order: str, registry: Registry) -> Resolution:
    """Resolve records, registering each one's NIF if new and upserting its email.

    ``order`` is a unique sequence number. Each record inherits its key from at most one earlier
    record. These links form a forest whose roots have a registered key or are assigned a new one.
    """
    links, counter = number_rows(
        _build_parent_links(records, order, registry),
        [order],
        "_new_sk",
        after=registry.counter,
        where=col("via") == "new",
    )
    is_root = col(order) == col("parent")
    root_sk = coalesce("_nif_sk", "_email_sk", "_new_sk")
    roots = find_roots(links.filter(~is_root).withColumnRenamed(order, "node"))
    inherited = lookup(
        roots, links.filter(is_root).select("parent", root_sk.alias("sk")), "parent"
    )
    sk = coalesce("sk", root_sk)
    assignments = links.join(
        inherited.select(col("node").alias(order), "sk"), order, "left"
    ).select(
        order,
        sk.alias("sk"),
        "via",
        (col("_last_of_email") & ~sk.eqNullSafe(col("_email_sk"))).alias("_sets_email"),
    )
    resolved = materialize(records.join(assignments, order))

    nifs = resolved.filter(_is_not_null(NIF) & (col("via") != "nif")).select(NIF, "sk")
    emails = resolved.filter("_sets_email").select(EMAIL, "sk")
    updates = Registry(nifs, emails, counter)
    return Resolution(resolved.drop("_sets_email"), updates, replaces_emails=True)


def _build_parent_links(
    records: DataFrame, order: str, registry: Registry
) -> DataFrame:
    """Link each record to a ``parent``: an earlier record with the same surrogate key, or itself.

    A record with a known NIF is an *anchor*: it maps its email to that NIF's key. Later records
    with that email link to the latest anchor, falling back to the email's first record.
    """
    position = col(order)
    block = order_blocks(records, order)
    has_earlier = col("_back") < position
    nif_links = link_rows(
        _with_registered_keys(records.select(order, *KEYS), registry), NIF, order, block
    )
    anchor = when(_is_not_null("_nif_sk"), position).when(has_earlier, col("_back"))
    anchored = nif_links.withColumns(
        {"_anchor": anchor, "_nif_known": anchor.isNotNull()}
    )
    match_method = when(col("_nif_known"), "nif").when(
        has_earlier | _is_not_null("_email_sk"), "email"
    )
    return link_rows(anchored, EMAIL, order, block, "_anchor").select(
        order,
        "_nif_sk",
        "_email_sk",
        coalesce("_anchor", "_back").alias("parent"),
        match_method.otherwise("new").alias("via"),
        (_is_not_null(EMAIL) & (col("_ahead") == position)).alias("_last_of_email"),
    )


def resolve_lookup_first(
    records: DataFrame, order: str, registry: Registry
) -> Resolution:
    """Resolve records, registering the NIF and email of unmatched records only.

    ``order`` must be unique. Records that create a new customer are identified first; every other
    record then matches either the registry or a customer created by an earlier record.
    """
    unmatched = lookup(records.select(order, *KEYS), registry.nifs, NIF, "left_anti")
    unmatched = lookup(unmatched, registry.emails, EMAIL, "left_anti")
    keyless = records.filter(~_is_not_null(NIF) & ~_is_not_null(EMAIL)).select(
        order, *KEYS
    )
    new_customers, counter = number_rows(
        match_greedily(unmatched, KEYS, order).unionByName(keyless),
        [order],
        "sk",
        after=registry.counter,
    )
    nifs, emails = (
        new_customers.filter(_is_not_null(key)).select(key, "sk", order) for key in KEYS
    )

    known_nifs = union_by_name([nifs, registry.nifs]).toDF(NIF, "_nif_sk", "_since")
    matches_nif = coalesce(col("_since") < col(order), _is_not_null("_nif_sk"))
    resolved = lookup(
        _resolve_by_email(records, order, registry, new_customers), known_nifs, NIF
    ).select(
        *records.columns,
        when(matches_nif, col("_nif_sk")).otherwise(col("sk")).alias("sk"),
        when(matches_nif, "nif").otherwise(col("via")).alias("via"),
    )
    return Resolution(
        materialize(resolved), Registry(nifs.drop(order), emails.drop(order), counter)
    )


def resolve_by_email(records: DataFrame, order: str, registry: Registry) -> Resolution:
    """Resolve records that have no NIF. ``order`` must be unique and can be any sortable type."""
    unmatched = (
        records.filter(_is_not_null(EMAIL))
        .groupBy(EMAIL)
        .agg(F.min(order).alias(order))
        .join(registry.emails, EMAIL, "left_anti")
    )
    keyless = records.filter(~_is_not_null(EMAIL)).select(EMAIL, order)
    new_customers, counter = number_rows(
        unmatched.unionByName(keyless), [order], "sk", after=registry.counter
    )
    emails = new_customers.filter(_is_not_null(EMAIL)).select(EMAIL, "sk")
    return Resolution(
        materialize(_resolve_by_email(records, order, registry, new_customers)),
        Registry(registry.nifs.limit(0), emails, counter),
    )


def reserve_keys(records: DataFrame, order: str, registry: Registry) -> Resolution:
    """Reserve a new surrogate key per record, for late-arriving customers known only by id."""
    reserved, counter = number_rows(records, [order], "sk", after=registry.counter)
    return Resolution(
        reserved.withColumn("via", lit(RESERVED)),
        Registry.empty(records.sparkSession, counter),
    )


def take_up_keys(records: DataFrame, order: str, registry: Registry) -> Resolution:
    """Register the NIFs and emails of records that already have a reserved ``sk``.

    As in :func:`resolve_learning`, a NIF keeps its first key and an email maps to its latest.
    """
    nifs = (
        records.filter(_is_not_null(NIF))
        .groupBy(NIF)
        .agg(min_by("sk", order).alias("sk"))
    )
    emails = (
        records.filter(_is_not_null(EMAIL))
        .groupBy(EMAIL)
        .agg(max_by("sk", order).alias("sk"))
    )
    updates = Registry(
        nifs.join(registry.nifs, NIF, "left_anti"), emails, registry.counter
    )
    return Resolution(
        records.withColumn("via", lit("new")), updates, replaces_emails=True
    )


def _is_not_null(col_name: str) -> Column:
    return isnotnull(col_name)


def _with_registered_keys(records: DataFrame, registry: Registry) -> DataFrame:
    """Add ``_nif_sk`` and ``_email_sk``, the keys registered for each record's NIF and email."""
    records = lookup(records, registry.nifs.withColumnRenamed("sk", "_nif_sk"), NIF)
    return lookup(records, registry.emails.withColumnRenamed("sk", "_email_sk"), EMAIL)


def _resolve_by_email(
    records: DataFrame, order: str, registry: Registry, new_customers: DataFrame
) -> DataFrame:
    """Add the ``sk`` and ``via`` that each record gets if it has no NIF match.

    A record without an email uses its ``order`` value as the join key, so a new customer matches
    its own row. The leading space prevents collisions with usable emails.
    """
    join_key = coalesce(EMAIL, concat(lit(" "), col(order).cast("string"))).alias(
        "_address"
    )
    sk_lookup = union_by_name([new_customers, registry.emails]).select(
        join_key, "sk", col(order).alias("_founder")
    )
    match_method = when(col("_founder") == col(order), "new").otherwise("email")
    return lookup(records.select("*", join_key), sk_lookup, "_address").select(
        *records.columns, "sk", match_method.alias("via")
    )
