"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

Spark ML's ``LDA`` infers one document at a time, which for short texts is mostly overhead. Here
each task vectorizes inference over thousands of documents, and Spark sums the sufficient statistics
per feature. The random draws match Spark ML's, so the same seed gives the same model with either.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, unwrap_udt

_DECAY = 0.51
# A document has converged when the mean absolute change in its topic weights is at most this.
_TOLERANCE = 1e-3
_INIT_GAMMA_SHAPE = 100.0
# Spark ML always uses this seed for inference, regardless of the training seed.
_INFERENCE_SEED = 1_421_925_485
_BATCH_BYTES = 16 << 20
_BLOCK_ENTRIES = 1 << 15


class TopicModel(NamedTuple):
    """Dirichlet parameters of the topic-feature distributions and the document-topic prior."""

    topics: np.ndarray
    prior: np.ndarray


def fit_topics(
    documents: DataFrame,
    num_topics: int,
    num_iterations: int,
    learning_offset: float,
    topic_concentration: float,
    seed: int,
) -> TopicModel:
    """Fit an LDA model on the ``features`` column, which must hold non-empty sparse count vectors.

    Each iteration samples a batch with replacement, using a sampling fraction of 1.
    """
    spark = documents.sparkSession
    untrained = LDA(k=num_topics, maxIter=0, seed=seed).fit(documents.limit(1))
    model = TopicModel(
        untrained.topicsMatrix().toArray().T, np.full(num_topics, 1 / num_topics)
    )
    rng = spark._jvm.java.util.Random(seed)
    # Skip the first seed, which was already used to initialize the topics.
    rng.nextLong()
    counts = documents.select(*_entries("features")).persist()
    try:
        steps = 0
        for _ in range(num_iterations):
            batch = counts.sample(True, 1.0, rng.nextLong())
            if batch.isEmpty():
                continue
            steps += 1
            learning_rate = (learning_offset + steps) ** -_DECAY
            stats, mean_log_theta = _compute_expectations(batch, model, rng.nextLong())
            model = TopicModel(
                (1 - learning_rate) * model.topics
                + learning_rate * (stats + topic_concentration),
                _update_prior(model.prior, mean_log_theta, learning_rate),
            )
    finally:
        counts.unpersist()
    return model


def dominant_topic(spark: SparkSession, model: TopicModel, features_col: str) -> Column:
    """Return the 1-based index of the top topic for each sparse vector in ``features_col``."""
    likelihoods = np.exp(_dirichlet_expectation(model.topics.T))
    init_weights = _init_topic_weights(spark, _INFERENCE_SEED, len(model.prior))
    prior = model.prior

    @arrow_udf("long")
    def predict_topic(indices: pa.Array, values: pa.Array) -> pa.Array:
        topic_ids = np.zeros(len(indices), np.int64)
        for doc_ids, ids, counts in _iter_padded_blocks(indices, values):
            topic_ids[doc_ids] = (
                _infer(likelihoods[ids], counts, prior, init_weights).argmax(0) + 1
            )
        return pa.array(topic_ids)

    return predict_topic(*_entries(features_col))


def _entries(features_col: str) -> list[Column]:
    return [
        unwrap_udt(col(features_col))[name].alias(name)
        for name in ("indices", "values")
    ]


def _init_topic_weights(spark: SparkSession, seed: int, num_topics: int) -> np.ndarray:
    """Sample initial topic weights close to 1 for per-document inference."""
    seed_parts = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    seed_parts[0], seed_parts[1] = struct.unpack(">ii", (seed % 2**64).to_bytes(8))
    rng = getattr(spark._jvm, "org.apache.commons.math3.random.MersenneTwister")(
        seed_parts
    )
    dists = getattr(spark._jvm, "breeze.stats.distributions")
    gamma = dists.Gamma(_INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, dists.RandBasis(rng))
    return np.array([gamma.sample() for _ in range(num_topics)])


def _compute_expectations(
    batch: DataFrame, model: TopicModel, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run the E-step and return expected topic-feature counts and mean log topic proportions."""
    likelihoods = np.exp(_dirichlet_expectation(model.topics.T))
    prior = model.prior
    vocab_size, num_topics = likelihoods.shape
    partitions = range(batch.rdd.getNumPartitions())
    inits = [
        _init_topic_weights(batch.sparkSession, seed + i, num_topics)
        for i in partitions
    ]
    topic_cols = [f"topic_{k}" for k in range(num_topics)]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield a row per feature, then one of summed log proportions and one of document count."""
        sums = np.zeros((num_topics, vocab_size + 2))
        init = inits[TaskContext.get().partitionId()]
        for record_batch in _coalesce_batches(batches):
            for doc_ids, ids, counts in _iter_padded_blocks(*record_batch.columns):
                block_likelihoods = likelihoods[ids]
                log_theta = _dirichlet_expectation(
                    _infer(block_likelihoods, counts, prior, init)
                )
                theta = np.exp(log_theta)
                scaled = counts / (
                    np.einsum("edt,td->ed", block_likelihoods, theta) + 1e-100
                )
                for k, theta_k in enumerate(theta):
                    sums[k] += np.bincount(
                        ids.ravel(), (scaled * theta_k).ravel(), vocab_size + 2
                    )
                sums[:, -2] += log_theta.sum(1)
                sums[:, -1] += len(doc_ids)
        nonzero = np.flatnonzero(sums.any(0))
        yield pa.record_batch([nonzero, *sums[:, nonzero]], ["row", *topic_cols])

    schema = ", ".join(["row long", *(f"{name} double" for name in topic_cols)])
    totals = (
        batch.mapInArrow(aggregate_partition, schema)
        .groupBy("row")
        .sum(*topic_cols)
        .toArrow()
    )
    sums = np.zeros((num_topics, vocab_size + 2))
    sums[:, totals["row"].to_numpy()] = [
        column.to_numpy() for column in totals.columns[1:]
    ]
    return sums[:, :-2] * likelihoods.T, sums[:, -2] / sums[:, -1]


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small Arrow batches so each holds more documents of similar length."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_padded_blocks(
    indices: pa.Array, values: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Bucket documents by length; yield their positions and zero-padded feature ids and counts."""
    lengths = indices.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    ids, counts = (
        np.append(lists.flatten().to_numpy(), 0) for lists in (indices, values)
    )
    buckets = np.ceil(2 * np.log2(lengths + 1))
    for bucket in np.unique(buckets):
        bucket_docs = np.flatnonzero(buckets == bucket)
        entry_idx = np.arange(max(lengths[bucket_docs].max(), 1))[:, None]
        docs_per_block = max(_BLOCK_ENTRIES // len(entry_idx), 1)
        for doc_ids in np.array_split(
            bucket_docs, -(-len(bucket_docs) // docs_per_block)
        ):
            flat_idx = np.where(
                entry_idx < lengths[doc_ids], offsets[doc_ids] + entry_idx, -1
            )
            yield doc_ids, ids[flat_idx], counts[flat_idx]


def _infer(
    likelihoods: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    init_weights: np.ndarray,
) -> np.ndarray:
    """Infer (topic, document) weights from ``likelihoods`` of shape (entry, document, topic)."""
    likelihoods = np.ascontiguousarray(likelihoods.transpose(0, 2, 1))
    doc_ids = np.arange(counts.shape[1])
    weights = np.repeat(init_weights[:, None], len(doc_ids), 1)
    final_weights, is_active = np.empty_like(weights), np.ones(len(doc_ids), bool)
    while len(doc_ids):
        theta = np.exp(_digamma(weights))
        scaled = counts / (np.einsum("etd,td->ed", likelihoods, theta) + 1e-100)
        prev_weights = weights
        weights = theta * np.einsum("etd,ed->td", likelihoods, scaled) + prior[:, None]
        exceeds_tolerance = np.abs(weights - prev_weights).sum(0) > _TOLERANCE * len(
            prior
        )
        converged = np.flatnonzero(is_active & ~exceeds_tolerance)
        final_weights[:, doc_ids[converged]] = weights[:, converged]
        is_active &= exceeds_tolerance
        # Dropping converged documents copies the arrays, so wait until enough have converged.
        if np.count_nonzero(is_active) < 0.75 * len(doc_ids):
            active = np.flatnonzero(is_active)
            doc_ids, is_active, weights, counts, likelihoods = (
                arr.take(active, -1)
                for arr in (doc_ids, is_active, weights, counts, likelihoods)
            )
    return final_weights


def _update_prior(
    prior: np.ndarray, log_theta: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a damped Newton step towards the maximum-likelihood prior, if it stays positive."""
    gradient = log_theta - _dirichlet_expectation(prior)
    curvature = -_trigamma(prior)
    shift = (gradient / curvature).sum() / (
        1 / _trigamma(prior.sum()) + (1 / curvature).sum()
    )
    updated = prior - learning_rate * (gradient - shift) / curvature
    return updated if (updated > 0).all() else prior


def _dirichlet_expectation(parameters: np.ndarray) -> np.ndarray:
    """Compute E[log X] for the Dirichlet distribution parameterized by each column."""
    return _digamma(parameters) - _digamma(parameters.sum(0))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma: the asymptotic series at ``x + 6`` minus six paired recurrence terms."""
    pair, z = x * (x + 5), x + 6
    correction = (
        (x + z - 1) * ((3 * pair + 20) * pair + 24) / (((pair + 10) * pair + 24) * pair)
    )
    inverse = 1 / z
    inverse_sq = inverse * inverse
    series = inverse_sq * (691 / 32760)
    for coefficient in (-1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12):
        series += coefficient
        series *= inverse_sq
    return np.log(z) - 0.5 * inverse + series - correction


def _trigamma(x: np.ndarray) -> np.ndarray:
    z = x + 12
    series = np.polyval([5 / 66, -1 / 30, 1 / 42, -1 / 30, 1 / 6, 1], z**-2.0)
    return sum((x + step) ** -2.0 for step in range(12)) + (series + 0.5 / z) / z
