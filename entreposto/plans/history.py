"""Customer district history as a type 4 slowly changing dimension (SCD).

One table holds each customer's current district, and a history table holds the closed periods.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
)

from entreposto.concurrency import run_concurrently
from entreposto.functions.dates import MIN_DATE
from entreposto.operators.districts import UNKNOWN, normalize_districts
from entreposto.operators.frames import union_by_name
from entreposto.operators.joins import as_of_join, lookup, get_new_rows
from entreposto.operators.survivorship import get_last_per_key
from entreposto.scratch import materialize
from entreposto.warehouse import model
from entreposto.warehouse.keys import ACCOUNT, KeyStore
from entreposto.warehouse.model import Table
from entreposto.warehouse.store import Warehouse

# Current and history tables for online accounts, keyed by source id.
ACCOUNT_DISTRICTS = Table(
    "contas", "cliente_id bigint, distrito string", key=("cliente_id",)
)
ACCOUNT_HISTORY = Table(
    "contas_historico", model.CUSTOMER_HISTORY.schema, key=model.CUSTOMER_HISTORY.key
)

# ``conta`` is the account that reported the move, for customers with multiple accounts.
_MOVE_SCHEMA = (
    "cliente_id bigint, conta bigint, data_inicio date, alterado_em timestamp_ntz, "
    "alteracao_id bigint, distrito string"
)
_REPORT_KEY = ("cliente_id", "conta", "data_inicio")


def get_initial_districts(accounts: DataFrame, geography: DataFrame) -> DataFrame:
    """Return each account's district at sign-up."""
    normalized = normalize_districts(accounts, geography).fillna({"distrito": UNKNOWN})
    return normalized.select("cliente_id", "distrito")


def get_district_changes(edits: DataFrame, geography: DataFrame) -> DataFrame:
    """Return the latest edit per customer and day, among those with a valid date and district."""
    moves = normalize_districts(edits, geography).select(
        "cliente_id",
        col("alterado_em").cast("date").alias("data_inicio"),
        "alterado_em",
        "alteracao_id",
        "distrito",
    )
    return _get_latest_per_day(
        moves.dropna().filter(col("data_inicio") > lit(MIN_DATE))
    )


def _get_latest_per_day(moves: DataFrame) -> DataFrame:
    order = struct("alterado_em", "alteracao_id")
    return get_last_per_key(moves, ["cliente_id", "data_inicio"], order)


def _with_initial_start_date(districts: DataFrame) -> DataFrame:
    return districts.select(
        "cliente_id", lit(MIN_DATE).alias("data_inicio"), "distrito"
    )


def _build_periods(moves: DataFrame) -> DataFrame:
    """Build periods from at most one move per customer and day, which bounds the window size."""
    customer_window = Window.partitionBy("cliente_id").orderBy("data_inicio")
    return (
        moves.withColumn("distrito_anterior", lag("distrito").over(customer_window))
        .filter(~col("distrito").eqNullSafe(col("distrito_anterior")))
        .withColumn("data_fim", lead("data_inicio").over(customer_window))
        .select(
            "cliente_id", "data_inicio", "data_fim", "distrito", "distrito_anterior"
        )
    )


def build_district_periods(
    accounts: DataFrame, edits: DataFrame, geography: DataFrame
) -> DataFrame:
    """Build each account's periods ``[data_inicio, data_fim)`` from its full edit history.

    The current period has a null end date. ``distrito_anterior`` is the previous period's district.
    """
    moves = lookup(
        get_district_changes(edits, geography),
        accounts.select("cliente_id"),
        "cliente_id",
        "left_semi",
    )
    return _build_periods(
        union_by_name(
            [
                _with_initial_start_date(get_initial_districts(accounts, geography)),
                moves,
            ]
        )
    )


def with_district_as_of(
    facts: DataFrame, periods: DataFrame, date_col: str
) -> DataFrame:
    """Add the customer's ``distrito`` as of ``date_col`` and their ``distrito_atual``.

    Dates not covered by a closed period fall back to the current district.
    """
    periods = materialize(
        periods.select("cliente_id", "data_inicio", "data_fim", "distrito")
    )
    is_current = col("data_fim").isNull()
    moved_customer_periods = periods.filter(
        ~is_current | (col("data_inicio") > lit(MIN_DATE))
    )
    period_starts = moved_customer_periods.select(
        "cliente_id", col("data_inicio").alias(date_col), "distrito"
    )
    current_districts = periods.filter(is_current).select(
        "cliente_id", col("distrito").alias("distrito_atual")
    )
    joined = lookup(
        as_of_join(facts, period_starts, "cliente_id", date_col),
        current_districts,
        "cliente_id",
    )
    return joined.withColumn("distrito", coalesce("distrito", "distrito_atual"))


@dataclass(frozen=True)
class DistrictHistory:
    """Incrementally maintains a ``current`` table and its ``history`` from batches of edits.

    Late-arriving edits can split or invalidate stored periods, so each day's last move is also
    logged, and the periods of the customers in a batch are rebuilt from that log. Only differences
    are written, so applying a batch is idempotent and a failed batch can be retried.
    """

    warehouse: Warehouse
    current: Table = model.CUSTOMERS
    history: Table = model.CUSTOMER_HISTORY

    def apply(self, edits: DataFrame, geography: DataFrame) -> None:
        """Apply edits whose ``cliente_id`` exists in ``current``; others are ignored."""
        self.record(get_district_changes(edits, geography), _build_periods)

    def record(
        self, moves: DataFrame, build_periods: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Log ``moves``, then rebuild and store affected customers' periods from their full logs."""
        warehouse = self.warehouse
        change_log = Table(f"{self.history.name}_mudancas", _MOVE_SCHEMA)
        moves = materialize(moves)
        customers = self._of(warehouse.read(self.current), moves)
        logged_moves = self._of(warehouse.read(change_log), moves).withColumn(
            "_logged", lit(True)
        )
        # Use the current district as the initial district only if the log has no initial entry.
        events = union_by_name(
            [
                logged_moves,
                self._of(moves, customers),
                _with_initial_start_date(customers),
            ]
        )
        recency = struct("alterado_em", "alteracao_id", "_logged")
        timeline = materialize(get_last_per_key(events, _REPORT_KEY, recency))

        periods = build_periods(timeline)
        closed_periods = periods.filter(col("data_fim").isNotNull())
        stored_periods = self._of(warehouse.read(self.history), moves)
        current_districts = periods.filter(col("data_fim").isNull()).selectExpr(
            "cliente_id", "distrito AS _now"
        )
        moved_customers = customers.join(current_districts, "cliente_id").filter(
            "_now IS DISTINCT FROM distrito"
        )

        def update_history() -> None:
            stale_periods = get_new_rows(
                stored_periods, closed_periods, self.history.key
            )
            changed_periods = get_new_rows(
                closed_periods, stored_periods, self.history.columns
            )
            warehouse.upsert(self.history, changed_periods, remove=stale_periods)

        def update_current() -> None:
            warehouse.append(change_log, timeline.filter(isnull("_logged")))
            warehouse.upsert(
                self.current, moved_customers.withColumn("distrito", col("_now"))
            )

        run_concurrently(warehouse.spark, update_history, update_current)

    def periods(self) -> DataFrame:
        """Return the stored periods from both tables; ``atual`` flags the current, open period."""
        closed_periods = self.warehouse.read(self.history)
        current_starts = closed_periods.groupBy("cliente_id").agg(
            F.max("data_fim").alias("data_inicio")
        )
        current = self.warehouse.read(self.current).join(
            current_starts, "cliente_id", "left"
        )
        start_date = coalesce("data_inicio", lit(MIN_DATE)).alias("data_inicio")
        all_periods = union_by_name(
            [closed_periods, current.select("cliente_id", start_date, "distrito")]
        )
        return all_periods.withColumn("atual", col("data_fim").isNull())

    @staticmethod
    def _of(df: DataFrame, customers: DataFrame) -> DataFrame:
        return df.join(customers, "cliente_id", "left_semi")


def track_customer_districts(
    warehouse: Warehouse, accounts: DataFrame, edits: DataFrame, geography: DataFrame
) -> None:
    """Apply account edits to a loaded warehouse's customer dimension and its history.

    A customer with multiple ``accounts`` moves whenever any of them changes district. An edit that
    leaves its own account's district unchanged is not a move, regardless of the other accounts.
    """
    moves = get_district_changes(edits, geography)
    initial_districts = get_initial_districts(accounts, geography).join(
        moves, "cliente_id", "left_semi"
    )
    keys = KeyStore(warehouse).assigned(ACCOUNT, "cliente_id").drop("via")
    account_events = lookup(
        union_by_name([moves, _with_initial_start_date(initial_districts)]),
        keys,
        "cliente_id",
        "inner",
    )
    customer_events = account_events.withColumnsRenamed(
        {"cliente_id": "conta", "sk": "cliente_id"}
    )
    DistrictHistory(warehouse).record(customer_events, _build_periods_across_accounts)


def _build_periods_across_accounts(timeline: DataFrame) -> DataFrame:
    account_window = Window.partitionBy("cliente_id", "conta").orderBy("data_inicio")
    with_previous = timeline.withColumn("_before", lag("distrito").over(account_window))
    is_edit = isnotnull("alteracao_id")
    is_initial = isnull("conta")
    is_change = is_edit & ~col("distrito").eqNullSafe(col("_before"))
    return _build_periods(
        _get_latest_per_day(with_previous.filter(is_initial | is_change))
    )
