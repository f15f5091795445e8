"""Scoring toxicity by the labelled examples nearest to a text in TF-IDF cosine.

A toxic text is mostly ordinary words, so over all words its neighbours would share its topic and
not its tone. The vectors therefore span the words that the labels tie to toxicity, chosen by a
likelihood-ratio test as is usual for nearest-neighbour text classifiers (Yang and Pedersen, 1997).
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lit,
    ln,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from entreposto.llm.columns import null_to_empty
from entreposto.llm.neighbour_votes import (
    TALLY_SIZE,
    Calibration,
    KnnClassifier,
    TermCounts,
)
from entreposto.operators.graph import connected_components
from entreposto.operators.joins import lookup
from entreposto.scratch import materialize

FOLDS = 4

_WORD = r"[\p{L}\p{M}\p{N}]+"
_SHINGLE_WORDS, _SKETCH_HASHES = 5, 8
_NEAR_DUPLICATE_THRESHOLD = Fraction(4, 5)
_NEIGHBOUR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "cosine": pa.float64(), "toxic": pa.int32()}
)
_SCORES_SCHEMA = "doc_id long, score double, evidence array<struct<doc_id: long, cosine: double, toxic: int>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """How the classifier is fitted.

    ``neighbours`` examples vote on each text. They come from a uniform sample of at most
    ``max_examples`` labelled documents, which is halved until its index, which every executor
    holds, has at most ``max_postings`` entries. A word counts if toxic examples have it at least
    ``min_lift`` times as often as clean ones, with a G statistic of at least ``min_evidence``.
    """

    neighbours: int = 15
    max_examples: int = 50_000
    max_postings: int = 4_000_000
    min_lift: float = 3.0
    min_evidence: float = 19.5


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``), learning from ``labels`` (``doc_id``, ``toxic``).

    Returns for every row ``doc_id``, ``score``, the probability that it is toxic, and ``evidence``,
    the examples that voted, nearest first. A score depends on the text alone, all of it. Document
    frequencies are counted over all of ``docs``, and the calibration is cross-validated.

    A text without any telling word, null and empty ones included, has no evidence and gets the
    toxic share of such examples. Without labels every score is low. Labels other than 0 and 1, or
    for no document, are ignored. Rows that share an id are one example. An example is left out if
    its five-word shingles have a Jaccard similarity of at least 0.8 to those of a kept one with its
    label. Of equally near examples the smaller id votes. Repeated rows and null ids are each
    scored. The ``carried`` columns, which can tell such rows apart, are returned after the others.
    Further columns are ignored, and no rows give no rows.
    """
    docs = docs.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text"), *carried
    )
    sample = _sample_labelled_docs(
        docs.select("doc_id", "text"), labels, settings.max_examples
    )
    examples = sample.drop("words").toArrow()
    examples = examples.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
    telling = materialize(_select_informative_terms(sample, examples, settings))
    if (telling.agg(F.sum("postings")).first()[0] or 0) > settings.max_postings:
        halved = replace(settings, max_examples=len(examples) // 2)
        return score_toxicity(docs, labels, halved, carried)

    vocabulary = telling.toArrow().sort_by("term")
    terms = _extract_vocabulary_words(vocabulary["term"].to_pylist())
    worded = docs.select("doc_id", _extract_words(), *carried)
    vectors = materialize(worded.select("doc_id", terms.alias("terms"), *carried))
    occurrences = sample.select("example", explode(terms).alias("term"))
    postings = occurrences.groupBy("example", "term").count().toArrow()
    idf = _compute_idf(vectors, vocabulary["term"])
    scorer = _Scorer(examples, vocabulary, postings, idf, settings.neighbours)
    fields = [
        *StructType.fromDDL(_SCORES_SCHEMA),
        *vectors.drop("doc_id", "terms").schema,
    ]
    return vectors.mapInArrow(scorer.score, StructType(fields))


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(_WORD), 0).alias("words")


def _extract_vocabulary_words(vocabulary: list[str]) -> Column:
    """Words are only letters and digits, so they need no escaping; the list becomes a hash set."""
    listed = ", ".join(f"'{term}'" for term in vocabulary or [""])
    return expr(f"filter(words, word -> word IN ({listed}))")


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    chosen = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = docs.join(broadcast(chosen), "doc_id").select("*", _extract_words())
    texts = materialize(
        labelled.withColumns(
            {
                "digest": xxhash64("text"),
                "example": monotonically_increasing_id(),
                "sketch": F.slice(
                    sort_array(_hash_shingles(col("words"))), 1, _SKETCH_HASHES
                ),
            }
        ).drop("words")
    )
    fold = pmod("digest", FOLDS).alias("fold")
    originals = texts.join(broadcast(_drop_near_duplicates(texts)), "example")
    return originals.select(
        "example", "doc_id", "digest", "toxic", fold, _extract_words()
    )


def _hash_shingles(words: Column) -> Column:
    """The hashes of a text's shingles. Its near copies have most of the smallest, its sketch."""
    starts = sequence(lit(1), greatest(size(words) - _SHINGLE_WORDS + 1, lit(1)))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, _SHINGLE_WORDS))
    )
    return array_distinct(hashes)


def _drop_near_duplicates(texts: DataFrame) -> DataFrame:
    """Each ``example`` that is not a near copy of an earlier one that is kept for its label.

    Many copies of one toxic text would otherwise make all its ordinary words look telling. Adjacent
    pairs of sketch hashes tie candidates into groups, inside which all shingles are compared. An id
    gives one example however many texts share it, so the sample of ids bounds their number.
    """
    first = F.min(struct("doc_id", "digest", "toxic", "example", "sketch")).alias(
        "held"
    )
    per_id = texts.groupBy("doc_id").agg(first).select("held.*")
    distinct = materialize(
        per_id.groupBy("toxic", "digest").agg(first).select("held.*")
    )
    pairs = transform(
        "sketch", lambda low, at: xxhash64("toxic", low, get("sketch", at + 1))
    )
    holders = distinct.select(col("example").alias("a"), explode(pairs).alias("pair"))
    links = lookup(holders, holders.groupBy("pair").agg(F.min("a").alias("b")), "pair")
    others = connected_components(links).toDF("example", "root")
    candidates = others.union(others.select("root", "root")).distinct()
    copies = (
        texts.join(broadcast(candidates), "example")
        .select("root", "doc_id", "example", _extract_words())
        .select(
            "root", "doc_id", "example", _hash_shingles(col("words")).alias("shingles")
        )
        .groupBy("root")
        .applyInArrow(_find_near_duplicates, "example long")
    )
    return materialize(distinct.select("example").join(copies, "example", "left_anti"))


def _find_near_duplicates(group: pa.Table) -> pa.Table:
    """The examples that are similar to a kept one with a smaller id.

    Similar texts must share one of their rarest shingles (Bayardo and others, 2007), so a passage
    that many have does not get each of them compared with all the rest.
    """
    group = group.sort_by("doc_id")
    hashes = pc.list_flatten(group["shingles"]).to_numpy()
    _, places, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    ranks = np.argsort(np.argsort(counts))[places]
    ends = np.cumsum(pc.list_value_length(group["shingles"]).to_numpy())
    kept, holders, copies = {}, defaultdict(list), []
    for example, shingles in zip(
        group["example"].to_pylist(), np.split(ranks, ends[:-1])
    ):
        spare = len(shingles) - math.ceil(_NEAR_DUPLICATE_THRESHOLD * len(shingles))
        rarest = np.sort(shingles)[: spare + 1].tolist()
        rivals = {rival for shingle in rarest for rival in holders.get(shingle, ())}
        if any(
            _jaccard_similarity(shingles, kept[rival]) >= _NEAR_DUPLICATE_THRESHOLD
            for rival in rivals
        ):
            copies.append(example)
        else:
            kept[example] = shingles
            for shingle in rarest:
                holders[shingle].append(example)
    return pa.table({"example": pa.array(copies, pa.int64())})


def _jaccard_similarity(own: np.ndarray, other: np.ndarray) -> Fraction:
    shared = len(np.intersect1d(own, other, assume_unique=True))
    return Fraction(shared, len(own) + len(other) - shared)


def _select_informative_terms(
    sample: DataFrame, examples: pa.Table, settings: ToxicitySettings
) -> DataFrame:
    """Terms with ``tells``: whether they count without each fold in turn, and last with all."""
    sizes = Counter(zip(examples["fold"].to_pylist(), examples["toxic"].to_pylist()))
    counts = [
        count_if(col("cell") == cell).alias(f"n{cell}") for cell in range(2 * FOLDS)
    ]
    cell = (2 * col("fold") + col("toxic")).alias("cell")
    holders = sample.select(cell, explode(array_distinct("words")).alias("term"))

    def tells(without: int) -> Column:
        folds = [fold for fold in range(FOLDS) if fold != without]
        having = [
            sum(col(f"n{2 * fold + label}") for fold in folds) for label in (0, 1)
        ]
        totals = [max(1, sum(sizes[fold, label] for fold in folds)) for label in (0, 1)]
        is_lifted = having[1] / totals[1] >= settings.min_lift * having[0] / totals[0]
        return is_lifted & (_g_statistic(having, totals) >= settings.min_evidence)

    postings = sum(col(f"n{cell}") for cell in range(2 * FOLDS)).alias("postings")
    return (
        holders.groupBy("term")
        .agg(*counts)
        .select("term", postings, array(*map(tells, range(FOLDS + 1))).alias("tells"))
        .filter(array_contains("tells", True))
    )


def _g_statistic(having: list[Column], totals: list[int]) -> Column:
    """How unlikely it is that a term is as common under one label as under the other."""

    def log_likelihood(count: Column, total: int) -> Column:
        parts = count, total - count
        return sum(part * ln(greatest(part, lit(1)) / total) for part in parts)

    return 2 * (
        sum(map(log_likelihood, having, totals))
        - log_likelihood(sum(having), sum(totals))
    )


def _compute_idf(vectors: DataFrame, vocabulary: pa.ChunkedArray) -> np.ndarray:
    holders = vectors.select(explode(array_distinct("terms")).alias("term"))
    counted = holders.groupBy("term").count().toArrow()
    frequencies = counted["count"].to_numpy()[
        _lookup_indices(vocabulary, counted["term"])
    ]
    return 1 + np.log((1 + vectors.count()) / (1 + frequencies))


def _lookup_indices(
    values: pa.ChunkedArray | pa.Array, among: pa.ChunkedArray
) -> np.ndarray:
    return pc.index_in(values, among).to_numpy().astype(np.int64)


class _Scorer:
    """The fitted classifier, as it is sent to the executors."""

    def __init__(
        self,
        examples: pa.Table,
        vocabulary: pa.Table,
        postings: pa.Table,
        idf: np.ndarray,
        k: int,
    ) -> None:
        self._vocabulary = vocabulary["term"]
        self._ids = examples["doc_id"].to_numpy()
        self._labels = examples["toxic"].to_numpy()
        counted = TermCounts.of(
            _lookup_indices(postings["example"], examples["example"]),
            _lookup_indices(postings["term"], self._vocabulary),
            postings["count"].to_numpy(),
        )
        tells = np.array(vocabulary["tells"].to_pylist(), bool).reshape(-1, FOLDS + 1)
        folds = examples["fold"].to_numpy()
        *without_fold, self._electorate = (
            KnnClassifier(
                counted.among(folds != fold), self._labels, idf * tells[:, fold], k
            )
            for fold in range(FOLDS + 1)
        )
        tallies = np.zeros((len(examples), TALLY_SIZE))
        for example, terms, counts in counted.by_text():
            tallies[example] = without_fold[folds[example]].vote(terms, counts).tally
        self._calibration = Calibration(tallies, self._labels)

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            holders = batch["terms"].value_parent_indices().to_numpy()
            found = _lookup_indices(batch["terms"].flatten(), self._vocabulary)
            tallies = np.zeros((len(batch), TALLY_SIZE))
            evidence = [[]] * len(batch)
            for row, terms, counts in TermCounts.of(
                holders, found, np.ones_like(found)
            ).by_text():
                voters, cosines, tallies[row] = self._electorate.vote(terms, counts)
                evidence[row] = list(
                    zip(self._ids[voters], cosines, self._labels[voters])
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": self._calibration.probabilities(tallies),
                    "evidence": pa.array(evidence, pa.list_(_NEIGHBOUR_TYPE)),
                    **{name: batch[name] for name in batch.schema.names[2:]},
                }
            )
