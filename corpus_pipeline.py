"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables.
All stages except the last preserve the columns of ``docs``. Text is never truncated, null text is
treated as empty, and empty input produces empty output. The three filters key each row by
``doc_id`` and text digest, so texts with a duplicate or null ID are evaluated independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
)

from entreposto.llm.columns import null_to_empty
from entreposto.llm.digest_index import DigestIndex, text_digest
from entreposto.llm.jobs import TOXIC_SCORE, read_table, training_labels
from entreposto.llm.mixing import mix_sources
from entreposto.llm.packing import pack_and_fill
from entreposto.llm.simhash import near_duplicate_groups
from entreposto.llm.tokens import Tokenizer
from entreposto.llm.toxicity import score_toxicity
from entreposto.operators.joins import prefilter_by_key
from entreposto.scratch import materialize, make_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored at or above ``TOXIC_SCORE`` by a model trained on ``labels``."""
    keyed_docs = docs.select("doc_id", "text", _text_digest().alias("digest"))
    scores = score_toxicity(
        keyed_docs, training_labels(spark, sf_dir), carried=["digest"]
    )
    toxic_keys = scores.filter(col("score") >= TOXIC_SCORE).select(
        _row_key(col("digest"))
    )
    toxic_keys = materialize(toxic_keys)
    candidates, non_candidates = _split_by_candidate_keys(
        docs, _row_key(_text_digest()), toxic_keys
    )
    return non_candidates.union(
        candidates.join(toxic_keys, "key", "left_anti").select("row.*")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest ID."""
    keep_flags = DigestIndex(spark, make_scratch_path(spark, "digests")).add(docs)
    keep_flags = keep_flags.select(_row_key(unhex("text_sha256")), "kept")
    return _deduplicate_by_key(docs, _row_key(text_digest("text")), keep_flags)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per connected component of SimHash near-duplicates."""
    key = _row_key(_text_digest())
    keyed_docs = docs.select(key.alias("doc_id"), "text")
    groups = near_duplicate_groups(keyed_docs, shingle_words=3, max_distance=3)
    keep_flags = groups.selectExpr("doc_id AS key", "doc_id = component_id AS kept")
    return _deduplicate_by_key(docs, key, keep_flags)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(docs, copy_column=None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences, including those from repeated rows."""
    return pack_and_fill(docs, Tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _text_digest() -> Column:
    return unhex(sha2(null_to_empty("text"), 256))


def _row_key(digest: Column) -> Column:
    """Build a non-null composite key that sorts by ID, with null IDs last."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(
        isnull("doc_id").alias("no_id"), doc_id, digest.alias("digest")
    ).alias("key")


def _split_by_candidate_keys(
    docs: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches for ``keys`` (as ``key`` and ``row``) and the rest.

    The split uses only IDs, so the text of non-candidates is neither hashed nor shuffled.
    """
    candidates, non_candidates = prefilter_by_key(
        docs, keys.select("key.doc_id"), "doc_id"
    )
    # Compute the key in a generator; otherwise a join would rehash the text on every sort comparison.
    return (
        candidates.select(inline(array(struct(key, struct("*").alias("row"))))),
        non_candidates,
    )


def _deduplicate_by_key(
    docs: DataFrame, key: Column, keep_flags: DataFrame
) -> DataFrame:
    """Return one row per ``kept`` key. Tie-breaking shuffles text only for duplicate keys."""
    key_counts = keep_flags.groupBy("key", "kept").count()
    affected_keys = materialize(key_counts.filter("NOT kept OR count > 1"))
    candidates, non_candidates = _split_by_candidate_keys(docs, key, affected_keys)
    unique_docs = non_candidates.union(
        candidates.join(affected_keys, "key", "left_anti").select("row.*")
    )
    duplicate_keys = affected_keys.filter("kept").select("key")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = candidates.join(duplicate_keys, "key", "left_semi")
    deduplicated = duplicates.groupBy("key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
