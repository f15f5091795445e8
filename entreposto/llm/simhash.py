"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from entreposto.llm.columns import null_to_empty
from entreposto.llm.pigeonring import link_similar_fingerprints
from entreposto.operators.graph import connected_components
from entreposto.operators.joins import lookup
from entreposto.scratch import materialize

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 16


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long, setting bits found in over half of its shingle hashes.

    Shingles are hashed with XXH64. Words are split on ASCII whitespace, with A to Z lower-cased. A
    text shorter than ``shingle_words`` forms a single shingle. Null or blank text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_fingerprint(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return fingerprints(null_to_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by the Hamming distance between their fingerprints.

    Fingerprints within ``max_distance`` are linked. Returns one row per input row with ``doc_id``,
    ``fingerprint`` and ``component_id``, the smallest id in its connected component. Fingerprints
    are deduplicated before linking.

    Texts are never truncated. Null and blank texts have fingerprint 0 and are linked normally.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the group is null.
    Other columns are ignored, and empty input returns an empty result.
    """
    hashed = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        link_similar_fingerprints(distinct, max_distance)
    ).toDF("fingerprint", "root")

    with_roots = lookup(distinct, roots, "fingerprint").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components = with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = lookup(with_roots, components, "root").select(
        "fingerprint", "component_id"
    )
    return lookup(hashed, labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_weights = np.zeros(64, np.int64)
    while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_weights += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_weights > 0).tobytes(), "big", signed=True)
