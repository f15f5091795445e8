"""Customer surrogate key maintenance for account edits and late-arriving accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, struct

from entreposto.operators.identity import (
    KEYS,
    reserve_keys,
    resolve_learning,
    with_identity_keys,
)
from entreposto.operators.joins import lookup
from entreposto.operators.sequences import order_blocks, with_last_preceding_value
from entreposto.operators.survivorship import get_last_per_key
from entreposto.scratch import materialize
from entreposto.warehouse.keys import ACCOUNT, EDIT, SIGN_UP, KeyStore

_EDIT_ID = "alteracao_id"


def apply_account_edits(
    key_store: KeyStore, accounts: DataFrame, edits: DataFrame
) -> DataFrame:
    """Run identity resolution, in arrival order, on edits that change an account's NIF or email.

    ``accounts`` holds the sign-up records and ``edits`` all subsequent edits. Edits resolved by an
    earlier call keep their key. Edits to other fields do not change the key: resolving them would
    give an account without usable identifiers a new key every time. Updates the registry and the
    accounts' keys, and returns each edit's ``sk``, ``via`` and ``sk_anterior``.
    """
    block = order_blocks(edits, _EDIT_ID)
    flagged = materialize(_detect_identity_changes(key_store, accounts, edits, block))
    unresolved = flagged.filter(col("_changed") & isnull("sk")).drop("sk", "via")
    resolution = resolve_learning(unresolved, _EDIT_ID, key_store.registry())
    latest_edits = get_last_per_key(resolution.rows, ["cliente_id"], col(_EDIT_ID))
    crosswalks = {
        ACCOUNT: latest_edits.select("cliente_id", "sk", "via"),
        EDIT: resolution.rows.select(_EDIT_ID, "sk", "via"),
        SIGN_UP: latest_edits.select("cliente_id", "_sign_up.*"),
    }
    key_store.save(resolution, **crosswalks)

    results = flagged.filter(~col("_changed") | isnotnull("sk")).unionByName(
        resolution.rows
    )
    results = with_last_preceding_value(
        results, "cliente_id", _EDIT_ID, block, "_last_sk", col("sk")
    )
    previous_sk = coalesce("_last_sk", "_sign_up.sk")
    return results.select(
        _EDIT_ID,
        "cliente_id",
        coalesce("sk", previous_sk).alias("sk"),
        coalesce("via", lit("unchanged")).alias("via"),
        previous_sk.alias("sk_anterior"),
    )


def _detect_identity_changes(
    key_store: KeyStore, accounts: DataFrame, edits: DataFrame, block: Column
) -> DataFrame:
    """Deduplicate edits, flag identifier changes in ``_changed`` and attach any existing ``sk``.

    ``_sign_up`` is the account's crosswalk entry from before any edit.
    """
    identifiers = struct(*KEYS)
    entry = struct("sk", "via")
    edits = with_identity_keys(edits.dropna(subset=["cliente_id"]))
    edits = edits.select(_EDIT_ID, "cliente_id", *KEYS).distinct()
    edits = with_last_preceding_value(
        edits, "cliente_id", _EDIT_ID, block, "_edited", identifiers
    )

    account_state = accounts.select(
        col("origem_id").alias("cliente_id"), identifiers.alias("_original")
    )
    for kind in (ACCOUNT, SIGN_UP):
        crosswalk = key_store.assigned(kind, "cliente_id").select(
            "cliente_id", entry.alias(kind)
        )
        account_state = account_state.join(
            crosswalk, "cliente_id", "full" if kind == ACCOUNT else "left"
        )
    return (
        lookup(edits, account_state, "cliente_id")
        .select(
            _EDIT_ID,
            "cliente_id",
            *KEYS,
            coalesce(SIGN_UP, ACCOUNT).alias("_sign_up"),
            (~identifiers.eqNullSafe(coalesce("_edited", "_original"))).alias(
                "_changed"
            ),
        )
        .join(key_store.assigned(EDIT, _EDIT_ID), _EDIT_ID, "left")
    )


def add_stub_customers(
    key_store: KeyStore, accounts: DataFrame, sales: DataFrame
) -> DataFrame:
    """Reserve surrogate keys for buyers in ``sales`` missing from the ``accounts`` snapshot.

    Returns each buyer's ``sk``, ``vendas`` count and ``primeira_venda``. When the account arrives,
    it reuses the reserved key and registers its NIF and email under it.
    """
    buyers = sales.groupBy("cliente_id").agg(
        count("*").alias("vendas"), F.min("data_venda").alias("primeira_venda")
    )
    unmatched_buyers = buyers.join(accounts, "cliente_id", "left_anti")
    stubs = key_store.assign(ACCOUNT, unmatched_buyers, "cliente_id", reserve_keys)
    return stubs.select("cliente_id", "sk", "vendas", "primeira_venda")
