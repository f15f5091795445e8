"""Exact top-k search by inner product over quantised embeddings.

Vectors are partitioned into shards and queries into blocks, both of bounded size. Partitioning uses
a hash of the id, so duplicate vectors do not cause skew. Each task searches one shard's M-tree for
one query block, and Spark merges the per-shard results. Neither side is broadcast or collected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from entreposto.llm.metric_tree import NO_SCORE, MetricTree
from entreposto.operators.frames import union_by_name, with_parsed
from entreposto.operators.survivorship import get_top_n_per_group

# Target number of vector components (rows x dimensions) per shard or query block.
COMPONENTS_PER_PARTITION = 1 << 22

# Smaller shards do not justify the task overhead, even if cores are idle.
_MIN_VECTORS = 1024
_QUERY_BATCH_SIZE = 1024
_RESULTS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantise(embedding: Column | str, scale: int) -> Column:
    """Quantise each component ``x`` to the long ``floor(scale * x)``, or null if not finite."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < math.inf, floor(scaled))

    return transform(embedding, quantise_component)


def top_k_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = True,
    part_components: int = COMPONENTS_PER_PARTITION,
) -> DataFrame:
    """Find the ``k`` vectors with the largest inner product for each query.

    Both inputs have ``vec_id`` and an integer array ``vector``. Returns up to ``k`` rows per query
    with ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id.

    Rows with a null id, vector or component are dropped, as are vectors with a norm of 2**31 or
    more, whose scores could overflow 64 bits. Shorter arrays are zero-padded. Rows are deduplicated
    by id. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    num_vectors, dim = vectors.agg(count("*"), F.max(size("vector"))).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    part_rows = max(1, part_components // (dim or 1))
    shards = max(
        1, math.ceil(num_vectors / part_rows), min(cores, num_vectors // _MIN_VECTORS)
    )
    blocks = max(1, math.ceil(queries.count() / part_rows))

    shard, block = (
        pmod(xxhash64("vec_id"), parts).cast("int") for parts in (shards, blocks)
    )
    vector_cells = sequence(shard * blocks, shard * blocks + blocks - 1)
    query_cells = sequence(block, lit(shards * blocks - 1), lit(blocks))
    cells = union_by_name(
        df.withColumns({"is_query": lit(df is queries), "cell": explode(cell_ids)})
        for df, cell_ids in ((vectors, vector_cells), (queries, query_cells))
    )

    def search_cell(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, k, exclude_own_id)

    results = (
        cells.repartitionById(shards * blocks, "cell")
        .groupBy("cell")
        .applyInArrow(search_cell, "query_id long, vec_id long, score long")
    )
    ranked = get_top_n_per_group(
        results, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = with_parsed(
        df.select(col("vec_id").cast("long"), "vector"),
        vector=col("vector").cast("array<long>"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = typed_df.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**62))
    return valid_df.withColumn("tie", xxhash64("vector"))


def _search_cell(cell: pa.Table, k: int, exclude_own_id: bool) -> pa.Table:
    dim = pc.max(pc.list_value_length(cell["vector"])).as_py()
    query_ids, queries = _as_matrix(cell.filter(cell["is_query"]), dim)
    ids, vectors = _as_matrix(cell.filter(pc.invert(cell["is_query"])), dim)
    if not len(ids) or not len(query_ids):
        return _RESULTS_SCHEMA.empty_table()
    has_exclusion = exclude_own_id & np.isin(query_ids, ids)
    excluded_rows = np.where(has_exclusion, ids.searchsorted(query_ids), -1)
    tree = MetricTree(vectors)
    offsets = range(_QUERY_BATCH_SIZE, len(queries), _QUERY_BATCH_SIZE)
    batches = zip(np.split(queries, offsets), np.split(excluded_rows, offsets))
    rows, scores, _ = zip(
        *(tree.search(batch, k, excluded) for batch, excluded in batches)
    )
    rows, scores = np.vstack(rows), np.vstack(scores)
    hits = np.nonzero(scores != NO_SCORE)
    return pa.table(
        [query_ids[hits[0]], ids[rows[hits]], scores[hits]], schema=_RESULTS_SCHEMA
    )


def _as_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and a matrix of their vectors, zero-padded to ``dim``."""
    order = np.lexsort((table["tie"].to_numpy(), table["vec_id"].to_numpy()))
    ids, first_indices = np.unique(table["vec_id"].to_numpy()[order], return_index=True)
    vectors = table["vector"].take(order[first_indices])
    matrix = np.zeros((len(ids), dim), np.int64)
    has_value = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return ids, matrix
