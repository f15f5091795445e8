"""Ordered greedy matching on two keys, used by lookup-first identity resolution."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    min_by,
    struct,
    when,
)

from entreposto.operators.frames import union_by_name
from entreposto.operators.graph import find_roots
from entreposto.operators.joins import lookup
from entreposto.operators.slices import ROWS_PER_SLICE, map_slices, get_slice_count
from entreposto.scratch import materialize

# For each of a claim's keys, the order of the first claim on it; null if the key has no conflict.
_FIRST_CLAIM_COLUMNS = ("_first_of_one", "_first_of_other")
_FREE, _IN_DOUBT, _TAKEN = range(3)


def match_greedily(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Match rows greedily in ``order``: a row takes its two keys only if both are still free.

    A rejected row takes neither key, so a row's outcome can depend on a chain of earlier rows. Null
    keys are not claimed, and rows without any key are ignored. Returns the ``order`` and ``keys``
    columns of the matched rows.

    Duplicate claims are dropped, and claims without a conflict match immediately. The rest are
    split into slices by ``order``, regardless of key. Each pass finds the guaranteed matches in
    every slice, resolves simple conflict chains across slices by pointer jumping, and removes
    claims that conflict with a match, which clears a hot key in one step. Only claims with several
    unresolved conflicts in earlier slices need another pass.
    """
    pending = rows.dropna(how="all", subset=list(keys))
    pending = pending.groupBy(*keys).agg(F.min(order).alias(order))
    has_conflict = coalesce(*_FIRST_CLAIM_COLUMNS).isNotNull()
    results = []
    while True:
        # _with_first_claims reads its input three times, so materialize it to avoid recomputation.
        claims = materialize(
            _with_first_claims(materialize(pending.select(order, *keys)), keys, order)
        )
        conflicts = claims.filter(has_conflict)
        num_slices = get_slice_count(conflicts, rows_per_slice)
        matches = map_slices(
            conflicts, num_slices, _find_guaranteed_matches, conflicts.schema
        )
        if num_slices > 1:
            matches = matches.union(
                _resolve_conflict_chains(conflicts, order, rows_per_slice)
            ).distinct()
        matches = materialize(matches)
        results += [claims.filter(~has_conflict), matches]
        if num_slices == 1:
            return union_by_name(results).select(order, *keys)
        pending = conflicts
        for key in keys:
            pending = lookup(pending, matches.select(key), key, "left_anti")


def _with_first_claims(claims: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    annotated = claims
    for key, name in zip(keys, _FIRST_CLAIM_COLUMNS, strict=True):
        first_claims = claims.groupBy(key).agg(
            F.min(order).alias(name), count("*").alias("_claims")
        )
        annotated = lookup(
            annotated, first_claims.filter("_claims > 1").drop("_claims"), key
        )
    return annotated.select(order, *keys, *_FIRST_CLAIM_COLUMNS)


def _find_guaranteed_matches(claims: pa.Table) -> pa.Table:
    """Return the claims in a slice that match regardless of the outcomes in earlier slices."""
    positions = claims.column(0)
    state_indices = []
    states = []
    for name in _FIRST_CLAIM_COLUMNS:
        first_positions = pc.coalesce(claims[name], positions).to_numpy()
        unique_positions, inverse = np.unique(first_positions, return_inverse=True)
        state_indices.append((inverse + len(states)).tolist())
        states += np.where(
            unique_positions < positions[0].as_py(), _IN_DOUBT, _FREE
        ).tolist()
    is_match = np.zeros(len(claims), bool)
    for row_index, (left, right) in enumerate(zip(*state_indices)):
        if (state := max(states[left], states[right])) != _TAKEN:
            is_match[row_index] = state == _FREE
            states[left] = states[right] = _TAKEN if state == _FREE else _IN_DOUBT
    return claims.filter(is_match)


def _resolve_conflict_chains(
    claims: DataFrame, order: str, rows_per_slice: int
) -> DataFrame:
    """Return the matches implied by chains of claims that each have a single earlier conflict.

    Such a claim matches if and only if the earlier claim is rejected. These equivalences between
    outcomes form a forest, whose roots are found by pointer jumping.
    """

    def outcome_id(claim_col: str, rejected: int) -> Column:
        return col(claim_col).cast("decimal(19,0)") * 2 + rejected

    num_conflicting_keys = sum(
        when(col(name) < col(order), 1).otherwise(0) for name in _FIRST_CLAIM_COLUMNS
    )
    second_claims = union_by_name(
        claims.filter(col(name) < col(order))
        .groupBy(col(name).alias("_rival"))
        .agg(
            F.min(order).alias(order),
            min_by(num_conflicting_keys, order).alias("_keys"),
        )
        for name in _FIRST_CLAIM_COLUMNS
    )
    equivalences = (
        struct(
            outcome_id(order, rejected).alias("node"),
            outcome_id("_rival", 1 - rejected).alias("parent"),
        )
        for rejected in (0, 1)
    )
    links = materialize(
        second_claims.filter("_keys = 1").select(inline(array(*equivalences)))
    )
    matched_roots = claims.filter(num_conflicting_keys == 0).select(
        outcome_id(order, 0).alias("parent")
    )
    implied_outcomes = lookup(
        find_roots(links, rows_per_slice), matched_roots, "parent", "left_semi"
    )
    return claims.join(
        implied_outcomes, outcome_id(order, 0) == col("node"), "left_semi"
    )
