"""Maintain the current account table from edits that may be duplicated or arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

from entreposto.concurrency import run_concurrently
from entreposto.operators.screening import ValidationResult, validate_rows
from entreposto.operators.survivorship import merge_with_precedence
from entreposto.sources.tables import Sources
from entreposto.streaming.inbox import FileStreamSource
from entreposto.streaming.sinks import Sink
from entreposto.streaming.state import RunningAggregate
from entreposto.warehouse.model import Table
from entreposto.warehouse.quarantine import QUARANTINE, to_quarantine_records
from entreposto.warehouse.store import Warehouse

_ACCOUNT_SCHEMA = (
    "cliente_id bigint, nif string, email string, concelho string, distrito string, "
    "alteracao_id bigint, alterado_em timestamp_ntz"
)
_SNAPSHOT = Table("contas_iniciais", _ACCOUNT_SCHEMA)
_EDITED_ACCOUNTS = Sink("contas_alteradas", _ACCOUNT_SCHEMA, key=("cliente_id",))
REJECTED_EDITS = Sink("alteracoes_rejeitadas", QUARANTINE.schema)

_ACCOUNTS_PER_BUCKET = 64


def upsert_accounts(
    sources: Sources, warehouse: Warehouse, edits: FileStreamSource
) -> None:
    """Upsert each account's latest edit into :func:`current_accounts`, seeded from the snapshot.

    Edits are ordered by event time, not arrival time, so a late edit never overwrites a newer one.
    """
    null_edit_columns = {"alteracao_id": lit(None), "alterado_em": lit(None)}
    warehouse.append(
        _SNAPSHOT, sources["clientes"].withColumns(null_edit_columns), "inicial"
    )
    rules = {
        "Alteracao sem cliente": col("cliente_id").isNull(),
        "Alteracao sem data": col("alterado_em").isNull(),
    }
    validated = validate_rows(edits.stream(), rules)
    aggregations = dict.fromkeys(_EDITED_ACCOUNTS.fields.names[1:], "last")
    latest_edits = RunningAggregate(
        _EDITED_ACCOUNTS.key, aggregations, order=["alterado_em", "alteracao_id"]
    ).updates(validated.accepted, floor(col("cliente_id") / _ACCOUNTS_PER_BUCKET))
    rejects = ValidationResult(validated.rejected.distinct()).rejects(
        "alteracoes", "alteracao_id"
    )
    run_concurrently(
        warehouse.spark,
        lambda: _EDITED_ACCOUNTS.fill(warehouse, latest_edits),
        lambda: REJECTED_EDITS.fill(warehouse, to_quarantine_records(rejects)),
    )


def current_accounts(warehouse: Warehouse) -> DataFrame:
    return merge_with_precedence(
        _EDITED_ACCOUNTS.read(warehouse), warehouse.read(_SNAPSHOT), "cliente_id"
    )
