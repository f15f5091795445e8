"""Ordered data quality rules that split rows into accepted and rejected."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, isnotnull, isnull, when

from entreposto.operators.joins import lookup, prefilter_by_key
from entreposto.scratch import materialize

REASON = "motivo_quarentena"
ROW_LABEL = "referencia"


@dataclass(frozen=True)
class Rejects:
    """An entity's rejected rows, each with a rejection reason and an identifying label."""

    entity: str
    rows: DataFrame


@dataclass(frozen=True)
class ValidationResult:
    """Every input row exactly once, with its rejection reason or null if it was accepted."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter(isnull(REASON)).drop(REASON)

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter(isnotnull(REASON))

    @property
    def own_columns(self) -> list[str]:
        """Column names, excluding temporary columns prefixed with an underscore."""
        return [name for name in self.rows.columns if not name.startswith("_")]

    def rejects(self, entity: str, *id_cols: str) -> Rejects:
        """Return the rejected rows for quarantine, labelled with their colon-separated ``id_cols``."""
        label = concat_ws(":", *(col(name).cast("string") for name in id_cols))
        return Rejects(
            entity, self.rejected.select(label.alias(ROW_LABEL), *self.own_columns)
        )

    def traced_to(self, source: DataFrame, *keys: str) -> ValidationResult:
        """Return the ``source`` rows that match a rejected row on ``keys``, with that row's reason.

        This lets rules run on projected or aggregated rows while full rows are quarantined.
        The source is prefiltered to avoid shuffling its accepted rows.
        """
        rejections = self.rejected.select(*keys, REASON)
        candidates = prefilter_by_key(source, rejections, keys).candidates
        return ValidationResult(
            lookup(candidates, rejections, keys, "inner").select(
                *source.columns, REASON
            )
        )

    def materialized(self) -> ValidationResult:
        """Materialize the result so that reading both accepted and rejected rows computes it once."""
        return ValidationResult(materialize(self.rows))


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose failure condition is true, or null if none is."""
    return coalesce(*(when(condition, reason) for reason, condition in rules.items()))


def validate_rows(rows: DataFrame, rules: Mapping[str, Column]) -> ValidationResult:
    """Apply ``rules``, which map reasons to failure conditions, and record each row's first failure.

    Rows rejected by an earlier validation keep their existing reason.
    """
    existing_reason = [REASON] if REASON in rows.columns else []
    return ValidationResult(
        rows.withColumn(REASON, coalesce(*existing_reason, first_failed_rule(rules)))
    )
