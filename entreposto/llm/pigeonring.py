"""Link 64-bit fingerprints within a small Hamming distance, using the pigeonring principle.

Split the bits into a ring of ``m = d + 1`` segments. If two fingerprints differ in at most ``d``
bits, then from some starting segment, every chain of ``l`` consecutive segments differs in at most
``l * d / m`` bits (Qin and Xiao, 2018): none in the first segment, one in the first two, and so on.

A *probe* is such a chain plus a choice of the half-segments that may contain the differing bits.
The rest of the chain must match exactly, and is used as the bucket key. A distance of 3 and a chain
length of 3 give 20 keys of 32 bits, whereas single segments would give 4 keys of 16 bits.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    sequence,
)

from entreposto.operators.frames import union_by_name
from entreposto.operators.graph import merge_labels
from entreposto.operators.joins import lookup
from entreposto.scratch import materialize

CHAIN_LENGTH = 3
MAX_BUCKET_ROWS = 1024

_BUCKET_KEY = ["probe", "key"]


class Probe(NamedTuple):
    """Bit masks for the bucket key and for each chain prefix (one segment, two segments, and so on)."""

    key: int
    prefixes: tuple[int, ...]


def ring_probes(
    fixed_mask: int, max_distance: int, chain_length: int
) -> Iterator[Probe]:
    """Yield probes that find all similar pairs among fingerprints that match on ``fixed_mask``."""
    free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
    ring = _split_bits(free_bits, max_distance + 1)
    for start in range(len(ring)):
        chain = (ring[start:] + ring[:start])[:chain_length]
        prefixes = tuple(accumulate(map(sum, chain)))
        halves = [
            (segment, sum(half))
            for segment, bits in enumerate(chain)
            for half in _split_bits(bits, 2)
        ]
        for wildcards in combinations(halves, len(chain) - 1):
            if all(
                segment > n_mismatches
                for n_mismatches, (segment, _) in enumerate(wildcards)
            ):
                yield Probe(
                    fixed_mask + prefixes[-1] - sum(half for _, half in wildcards),
                    prefixes,
                )


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    chain_length: int = CHAIN_LENGTH,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return edges ``(a, b)`` that cluster distinct ``fingerprint`` values by Hamming distance.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    Buckets larger than ``max_bucket_rows`` are split rather than compared pairwise. Their members
    already match on the key, so a new ring over the remaining bits splits them without losing a pair.
    """
    if not 0 <= max_distance < 64 or chain_length < 1:
        raise ValueError(
            "The distance must be from 0 to 63, and the chain at least 1 long."
        )
    # A bucket above 2**max_distance rows has a free bit per segment, so every split makes progress.
    is_oversized = col("count") > max(max_bucket_rows, 2**max_distance)
    pending = fingerprints.select("fingerprint", lit(0).alias("ring"))
    fixed_masks, edges = [0], []
    while True:
        rings = [
            list(ring_probes(mask, max_distance, chain_length)) for mask in fixed_masks
        ]
        probes = [probe for ring in rings for probe in ring]
        keyed = _with_probe_keys(pending, probes, len(rings[0]))
        bucket_sizes = materialize(
            keyed.groupBy(*_BUCKET_KEY).count().filter("count > 1")
        )
        buckets = (
            lookup(keyed, bucket_sizes.filter(~is_oversized), _BUCKET_KEY, "left_semi")
            .groupBy(*_BUCKET_KEY)
            .agg(collect_list("fingerprint").alias("members"))
        )
        prefixes = np.array([probe.prefixes for probe in probes], np.uint64)
        edges.append(
            buckets.mapInArrow(
                partial(_link_within_buckets, prefixes, max_distance), "a long, b long"
            )
        )

        oversized_buckets = bucket_sizes.filter(is_oversized)
        probes_to_split = [
            row.probe for row in oversized_buckets.select("probe").distinct().collect()
        ]
        if not probes_to_split:
            return union_by_name(edges)
        fixed_masks = [probes[probe].key for probe in probes_to_split]
        ring = (
            array_position(
                _long_array_literal(probes_to_split), col("probe").cast("long")
            ).cast("int")
            - 1
        )
        members = lookup(keyed, oversized_buckets, _BUCKET_KEY, "left_semi")
        pending = materialize(members.select("fingerprint", ring.alias("ring")))


def _split_bits(bits: list[int], n_parts: int) -> list[list[int]]:
    size = len(bits)
    return [
        bits[size * part // n_parts : size * (part + 1) // n_parts]
        for part in range(n_parts)
    ]


def _long_array_literal(values: Sequence[int]) -> Column:
    return from_json(lit(json.dumps(values)), "array<bigint>")


def _with_probe_keys(
    fingerprints: DataFrame, probes: Sequence[Probe], probes_per_ring: int
) -> DataFrame:
    masks = np.array([probe.key for probe in probes], np.uint64).view(np.int64).tolist()
    first_probe = col("ring") * probes_per_ring
    probe = explode(sequence(first_probe, first_probe + probes_per_ring - 1)).alias(
        "probe"
    )
    key = col("fingerprint").bitwiseAND(get(_long_array_literal(masks), col("probe")))
    return fingerprints.select("fingerprint", probe).withColumn("key", key)


def _link_within_buckets(
    prefixes: np.ndarray, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare bucket members pairwise, and link each only to the minimum of its connected component."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten().to_numpy()
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        probe_ids = np.repeat(batch["probe"].to_numpy(), sizes)
        nodes, node_ids = np.unique(members, return_inverse=True)
        labels = np.arange(len(nodes))
        active = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = active = active[active + offset < bucket_end[active]]
            diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            for length in range(2, prefixes.shape[1] + 1):
                prefix_distance = np.bitwise_count(
                    diff_bits & prefixes[probe_ids[left], length - 1]
                )
                is_candidate = prefix_distance <= length * max_distance // (
                    max_distance + 1
                )
                left = left[is_candidate]
                diff_bits = diff_bits[is_candidate]
            matches = left[np.bitwise_count(diff_bits) <= max_distance]
            merge_labels(labels, node_ids[matches], node_ids[matches + offset])
        is_linked = nodes[labels] != nodes
        yield pa.record_batch({"a": nodes[is_linked], "b": nodes[labels[is_linked]]})
