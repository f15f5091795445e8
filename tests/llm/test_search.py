import math

import numpy as np
import pytest

from entreposto.llm import jobs, statements
from entreposto.llm.metric_tree import MetricTree
from entreposto.llm.search import quantise, top_k_inner_product
from tests.llm.corpus import run_duckdb_query, with_conflicting_columns
from tests.support import create_df, rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def test_job_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.1"
    expected = run_duckdb_query(
        dataset_dir, "embeddings", statements.NEAREST_EMBEDDINGS
    )
    assert (
        expected and rows(jobs.nearest_embeddings(spark, str(dataset_dir))) == expected
    )


@pytest.mark.parametrize("spread", [0, 2, 300, 2**29])
def test_tree_matches_brute_force_with_ties_duplicates_and_large_values(spread):
    vectors = np.random.default_rng(0).integers(-spread, spread + 1, (1500, 4))
    vectors[::3] = vectors[1]
    query_indices = np.arange(0, 1500, 20)
    result = MetricTree(vectors, page_entries=6).search(
        vectors[query_indices], 5, query_indices
    )
    for query, top_rows, scores in zip(query_indices, result.rows, result.scores):
        products = vectors @ vectors[query]
        expected = [
            row for row in np.argsort(-products, kind="stable")[:6] if row != query
        ][:5]
        assert (top_rows.tolist(), scores.tolist()) == (
            expected,
            products[expected].tolist(),
        )


def test_stored_bounds_prune_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.choice([-100, 100], (40, 32))
    vectors = centroids[rng.integers(40, size=20_000)] + rng.integers(
        -9, 10, (20_000, 32)
    )
    result = MetricTree(vectors).search(vectors[:200], 5, np.full(200, -1))
    assert (result.scores == -np.sort(-vectors[:200] @ vectors.T)[:, :5]).all()
    assert result.products_computed < 0.15 * 200 * len(vectors)


def test_merging_shards_and_blocks_returns_exact_top_k(spark):
    vectors = np.random.default_rng(1).integers(-3, 4, (2400, 3))
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    products = vectors @ vectors.T
    result_df = top_k_inner_product(
        vectors_df, vectors_df, 4, exclude_own_id=False, part_components=3600
    )
    assert rows(result_df) == [
        (query, rank, row, products[query, row])
        for query in range(2400)
        for rank, row in enumerate(np.argsort(-products[query], kind="stable")[:4], 1)
    ]


def test_handles_edge_case_rows(spark):
    values = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 1.0]),
    ]
    values += [(4, None), (5, [1.0, None]), (6, [math.nan, 1.0]), (7, [-math.inf, 1.0])]
    values += [(8, [1e30, 0.0]), (None, [1.0, 1.0])]
    embeddings = create_df(spark, "vec_id bigint, embedding array<float>", values)
    vectors_df = embeddings.withColumn("vector", quantise("embedding", 256))
    vectors_df = with_conflicting_columns(
        vectors_df, "cell", "score", "tie", "is_query"
    )

    result_df = top_k_inner_product(
        vectors_df.filter("vec_id IN (0, 4, 6)"), vectors_df, 5
    )

    assert rows(result_df) == [(0, 1, 1, 256 * 128), (0, 2, 2, 0), (0, 3, 3, -256)]
    assert top_k_inner_product(vectors_df, vectors_df.limit(0), 5).count() == 0
    assert top_k_inner_product(vectors_df.limit(0), vectors_df, 5).count() == 0
