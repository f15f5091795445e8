"""Identity resolution across the three sources, for jobs that only need customer keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from entreposto.concurrency import shared_property, run_concurrently
from entreposto.operators.identity import (
    KEYS,
    resolve_by_email,
    resolve_learning,
    resolve_lookup_first,
    with_identity_keys,
)
from entreposto.plans.reviews import build_author_records
from entreposto.scratch import materialize
from entreposto.sources.tables import Sources
from entreposto.warehouse.keys import (
    ACCOUNT,
    REVIEW,
    STORE_ROW,
    EphemeralKeyStore,
    KeyStore,
)
from entreposto.warehouse.store import Warehouse


class Identities:
    """Resolves online accounts, then store rows, then review authors against a shared registry.

    Accounts are entered by their owners, so they are trusted to update the registry. Store rows are
    entered at checkout, so they only add unmatched customers. Records are keyed by ``origem_id``.

    If ``warehouse`` is given, assignment continues from its stored keys and new keys are persisted.
    """

    def __init__(self, sources: Sources, warehouse: Warehouse | None = None) -> None:
        self.sources = sources
        self.keys = (
            KeyStore(warehouse) if warehouse else EphemeralKeyStore(sources.spark)
        )

    @shared_property
    def account_records(self) -> DataFrame:
        return self._records("clientes", "cliente_id")

    @shared_property
    def buyer_records(self) -> DataFrame:
        return self._records("vendas_fisicas", "linha")

    @shared_property
    def accounts(self) -> DataFrame:
        return self.keys.assign(
            ACCOUNT, self.account_records, "origem_id", resolve_learning
        )

    @shared_property
    def buyers(self) -> DataFrame:
        # Materialize buyer records while accounts are resolved, so they are parsed only once.
        records, _ = run_concurrently(
            self.sources.spark,
            lambda: materialize(self.buyer_records),
            lambda: self.accounts,
        )
        return self.keys.assign(STORE_ROW, records, "origem_id", resolve_lookup_first)

    @shared_property
    def authors(self) -> DataFrame:
        self.resolve("buyers")
        records = build_author_records(self.sources["reviews"])
        return self.keys.assign(REVIEW, records, "review_id", resolve_by_email)

    def resolve(self, source: str) -> None:
        """Assign keys up to and including ``source``: ``accounts``, ``buyers`` or ``authors``."""
        getattr(self, source)

    def _records(self, table: str, id_col: str) -> DataFrame:
        keyed = with_identity_keys(self.sources[table])
        return keyed.select(id_col, *KEYS).withColumnRenamed(id_col, "origem_id")
