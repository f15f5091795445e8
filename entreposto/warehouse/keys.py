"""Customer surrogate key assignment, either scoped to one run or persisted across runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, isnull, lit

from entreposto.operators.frames import union_by_name
from entreposto.operators.identity import (
    EMAIL,
    NIF,
    RESERVED,
    Registry,
    Resolution,
    Resolver,
    take_up_keys,
)
from entreposto.operators.joins import within_range_of
from entreposto.scratch import materialize
from entreposto.warehouse.model import Table
from entreposto.warehouse.store import Warehouse

REGISTRY = Table(
    "registo_identidades",
    "key_type string, key_value string, sk bigint, via string",
    key=("key_type", "key_value"),
    partition_by=("key_type",),
)

# Source record types whose surrogate keys are persisted.
ACCOUNT = "account"
STORE_ROW = "store_row"
REVIEW = "review"
EDIT = "account_edit"
# The original surrogate key of an edited account.
SIGN_UP = "sign_up"


class EphemeralKeyStore:
    """Assigns surrogate keys starting from 1, without persisting them across runs."""

    def __init__(self, spark: SparkSession) -> None:
        self._registry = Registry.empty(spark)

    @property
    def counter(self) -> int:
        """The last assigned surrogate key."""
        return self._registry.counter

    def assign(
        self, record_type: str, records_df: DataFrame, id_col: str, resolver: Resolver
    ) -> DataFrame:
        """Add ``sk`` and ``via`` to ``records_df``, using the registry built by earlier calls."""
        resolution = resolver(records_df, id_col, self._registry)
        self._registry = self._registry.after(resolution)
        return resolution.rows


class KeyStore:
    """Persists the registered NIFs and emails, the key counter, and the source record crosswalk.

    They share one table so that a single write updates them atomically. A job that fails at any
    point therefore cannot lose a key or assign it twice.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse

    @property
    def counter(self) -> int:
        """The last assigned key. Every save records the counter, so the maximum is current."""
        if not self._warehouse.batches(REGISTRY):
            return 0
        return self._entries("counter").orderBy(desc("sk")).first()["sk"]

    def registry(self) -> Registry:
        """Return the stored registry, or an empty one if nothing has been saved."""
        return Registry(
            self._entries("nif").select(
                col("key_value").try_cast("bigint").alias(NIF), "sk"
            ),
            self.emails(),
            self.counter,
        )

    def emails(self) -> DataFrame:
        return self._entries("email").select(col("key_value").alias(EMAIL), "sk")

    def listing(self) -> DataFrame:
        """Return the registry as ``(key_type, key_value, sk)`` rows, including one counter row."""
        counter_df = (
            self._entries("counter").groupBy(*REGISTRY.key).agg(F.max("sk").alias("sk"))
        )
        return self._entries("nif", "email").drop("via").unionByName(counter_df)

    def assigned(
        self, record_type: str, id_col: str, id_type: str = "bigint"
    ) -> DataFrame:
        """Return the crosswalk for one record type as ``(id_col, sk, via)`` rows."""
        record_id = col("key_value").try_cast(id_type).alias(id_col)
        return self._entries(record_type).select(record_id, "sk", "via")

    def assign(
        self, record_type: str, records_df: DataFrame, id_col: str, resolver: Resolver
    ) -> DataFrame:
        """Add ``sk`` and ``via`` to ``records_df``, resolving and saving only new records.

        A record with a reserved key claims that key, and its identifiers are registered under it.
        """
        has_history = self.has_seen(record_type)

        def resolve_and_save(df: DataFrame, resolve_fn: Resolver) -> DataFrame:
            registry = self.registry()
            resolution = resolve_fn(
                df, id_col, registry.near(df) if has_history else registry
            )
            self.save(
                resolution, **{record_type: resolution.rows.select(id_col, "sk", "via")}
            )
            return resolution.rows

        if not has_history:
            return resolve_and_save(records_df, resolver)
        crosswalk_df = self.assigned(
            record_type, id_col, dict(records_df.dtypes)[id_col]
        )
        pruned_crosswalk_df = crosswalk_df.filter(within_range_of(records_df, id_col))
        joined_df = materialize(records_df.join(pruned_crosswalk_df, id_col, "left"))
        is_new = isnull("sk")
        is_claimable = (col("via") == RESERVED) & (NIF in records_df.columns)
        has_new, has_claimable = joined_df.agg(
            bool_or(is_new), bool_or(is_claimable)
        ).first()
        keyed_dfs = [joined_df.filter(~is_new & ~is_claimable)]
        if has_claimable:
            keyed_dfs.append(
                resolve_and_save(joined_df.filter(is_claimable), take_up_keys)
            )
        if has_new:
            keyed_dfs.append(
                resolve_and_save(joined_df.filter(is_new).drop("sk", "via"), resolver)
            )
        return union_by_name(keyed_dfs)

    def has_seen(self, record_type: str) -> bool:
        return self._warehouse.has_partition(REGISTRY, key_type=record_type)

    def save(self, resolution: Resolution, **crosswalks: DataFrame) -> None:
        """Persist new identifiers, the counter, and ``(id, sk, via)`` crosswalks by record type."""

        def build_entries(
            key_type: str, df: DataFrame, key_value: Column, *extra_cols: str
        ) -> DataFrame:
            key_cols = [
                lit(key_type).alias("key_type"),
                key_value.cast("string").alias("key_value"),
            ]
            return df.select(*key_cols, "sk", *extra_cols)

        warehouse = self._warehouse
        updates = resolution.learned
        counter_df = warehouse.spark.range(
            updates.counter, updates.counter + 1, 1, 1
        ).toDF("sk")
        entry_dfs = [
            build_entries("nif", updates.nifs, col(NIF)),
            build_entries("email", updates.emails, col(EMAIL)),
            build_entries("counter", counter_df, lit("current_sk")),
            *(
                build_entries(record_type, df, df[0], "via")
                for record_type, df in crosswalks.items()
            ),
        ]
        write = warehouse.upsert if resolution.replaces_emails else warehouse.append
        write(REGISTRY, union_by_name(entry_dfs))

    def _entries(self, *key_types: str) -> DataFrame:
        return self._warehouse.read(REGISTRY).filter(col("key_type").isin(*key_types))
