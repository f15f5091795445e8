"""An exact similarity self-join for texts within an edit distance of two.

Texts are compared only if they share a signature, which every similar pair is guaranteed to do.
There are three signature schemes, each more selective and more expensive than the last. Texts in
oversized signature buckets fall through to the next scheme, so no bucket is truncated and no match
is missed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from entreposto.operators.frames import union_by_name
from entreposto.operators.joins import lookup
from entreposto.scratch import materialize

MAX_EDITS = 2
MAX_COMPARED = 32

_NUM_SEGMENTS = 5


def find_similar_pairs(
    texts: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    max_bucket_size: int = MAX_COMPARED,
) -> DataFrame:
    """Find pairs of distinct texts that share a blocking key and are within :data:`MAX_EDITS`.

    Returns ``block_cols``, ``text_a < text_b`` and their Levenshtein ``distance``.
    """
    pending = texts.select(
        struct(*block_cols).alias("block"), col(text_col).alias("text")
    ).distinct()
    matches = []
    for build_signatures in (_build_block_signatures, _build_segment_signatures):
        signatures = build_signatures(pending)
        bucket_sizes = signatures.filter("indexed").groupBy("signature").count()
        oversized = materialize(bucket_sizes.filter(col("count") > max_bucket_size))
        matches.append(
            _compare_candidates(lookup(signatures, oversized, "signature", "left_anti"))
        )
        if oversized.isEmpty():
            break
        deferred = lookup(signatures, oversized, "signature", "left_semi")
        pending = materialize(deferred.select("block", "text").distinct())
    else:
        matches.append(_compare_candidates(_build_deletion_signatures(pending)))
    return (
        union_by_name(matches)
        .distinct()
        .select("block.*", "text_a", "text_b", "distance")
    )


def _compare_candidates(signatures: DataFrame) -> DataFrame:
    index = signatures.filter("indexed").select(
        "signature", "block", col("text").alias("other")
    )
    distance = when(col("text") != col("other"), levenshtein("text", "other"))
    return (
        signatures.join(index, ["signature", "block"])
        .filter(F.abs(F.length("text") - F.length("other")) <= MAX_EDITS)
        .select(
            "block",
            least("text", "other").alias("text_a"),
            greatest("text", "other").alias("text_b"),
            distance.alias("distance"),
        )
        .filter(col("distance") <= MAX_EDITS)
    )


def _with_signatures(texts: DataFrame, is_indexed: Column, *parts: Column) -> DataFrame:
    """Add the ``signature`` join key. All rows probe the index; only ``indexed`` rows are in it."""
    signature = xxhash64("block", *parts).alias("signature")
    return texts.select("block", "text", signature, is_indexed.alias("indexed"))


def _substring(start: Column, end: Column) -> Column:
    return substring("text", start + 1, end - start)


def _build_block_signatures(texts: DataFrame) -> DataFrame:
    return _with_signatures(texts, lit(True))


def _build_segment_signatures(texts: DataFrame) -> DataFrame:
    """Build signatures from three of the shorter text's five segments (after Li et al., 2011).

    Two edits leave at least three segments intact, so each signature omits segments ``i`` and
    ``j``. The other text is ``longer`` by up to two characters, and contains the substring between
    the omitted segments offset by ``shift``.
    """
    variants = ", ".join(
        f"named_struct('i', {i}, 'j', {j}, 'longer', {length_diff}, 'shift', {shift})"
        for i, j in combinations(range(_NUM_SEGMENTS), 2)
        for length_diff in range(MAX_EDITS + 1)
        for shift in (range(length_diff - 1, 2) if j > i + 1 else [0])
    )
    i, j, length_diff, shift = map(col, ("i", "j", "longer", "shift"))
    length = F.length("text") - length_diff

    def get_segment_start(segment: Column) -> Column:
        return floor(segment * length / _NUM_SEGMENTS).cast("int")

    return _with_signatures(
        texts.select("*", inline(expr(f"array({variants})"))),
        (length_diff == 0) & (shift == 0),
        struct(length, i, j),
        _substring(lit(0), get_segment_start(i)),
        _substring(get_segment_start(i + 1) + shift, get_segment_start(j) + shift),
        _substring(get_segment_start(j + 1) + length_diff, length + length_diff),
    )


def _build_deletion_signatures(texts: DataFrame) -> DataFrame:
    """Build signatures by deleting up to two characters. Similar texts always share a variant."""
    i = col("i")
    j = col("j")
    end = F.length("text")
    # A position equal to the text length deletes nothing.
    positions = texts.withColumn("i", explode(sequence(lit(0), end))).withColumn(
        "j", explode(sequence(least(i + 1, end), end))
    )
    variant = concat(
        _substring(lit(0), i), _substring(i + 1, j), _substring(j + 1, end)
    )
    return _with_signatures(positions, lit(True), variant).distinct()
