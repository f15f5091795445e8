import math
from collections import Counter
from itertools import count, pairwise

import pytest
from pyspark.sql.functions import length, lit, xxhash64

from entreposto.llm.mixing import mix_sources
from entreposto.llm.repetition import COPIES_PER_RUN
from tests.llm.corpus import assert_native_plan, with_conflicting_columns
from tests.support import create_df, rows

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def poisson_quantile(rate, probability):
    cdf = 0
    for k in count():
        cdf += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        if cdf > probability:
            return k


def test_copy_counts_match_inverse_poisson_cdf_per_source(spark):
    sizes = {"web": 6000, "books": 500, "manual": 1, "unwanted": 499}
    weights = {"web": 2, "books": 5, "manual": 3, "absent": 9}
    sources = [name for name, size in sizes.items() for _ in range(size)]
    docs_df = create_df(
        spark, DOCS_SCHEMA, [(i, "four", name) for i, name in enumerate(sources)]
    )

    mixed_df = mix_sources(docs_df, weights, epochs=2, seed=7)

    hashes = rows(docs_df.select("doc_id", "source", xxhash64(lit(7), "doc_id")))
    expected = [
        (doc_id, copy_index)
        for doc_id, name, doc_hash in hashes
        if name in weights
        for copy_index in range(
            poisson_quantile(
                1400 * weights[name] / sizes[name], (doc_hash % 2**64 >> 11) / 2**53
            )
        )
    ]
    assert rows(mixed_df, "doc_id", "copy") == expected
    source_counts = Counter(sources[doc_id] for doc_id, _ in expected)
    assert source_counts == pytest.approx(
        {"web": 2800, "books": 7000, "manual": 4200}, rel=0.06
    )
    assert source_counts["manual"] > COPIES_PER_RUN
    assert_native_plan(mixed_df)


def test_mix_is_temperature_scaled_shuffled_and_independent_of_partitioning(spark):
    docs_df = create_df(
        spark,
        DOCS_SCHEMA,
        [(i, "x", "big" if i < 3600 else "small") for i in range(4000)],
    )
    mixed_rows = mix_sources(docs_df).collect()

    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"big": 3000, "small": 1000}, 0.1
    )
    is_ascending = [
        first.doc_id < second.doc_id for first, second in pairwise(mixed_rows)
    ]
    assert sum(is_ascending) / len(is_ascending) == pytest.approx(0.5, abs=0.03)
    assert rows(mix_sources(docs_df.repartition(3))) == sorted(map(tuple, mixed_rows))


def test_handles_edge_case_rows(spark):
    long_text = "y" * 1_000_000
    records = [
        (1, long_text, None),
        (1, long_text, None),
        (None, None, None),
        (2, "", "blank"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, records), "Copy", "hash", "copies", "_0", "a.b"
    )

    mixed_df = mix_sources(docs_df, epochs=20)

    assert mixed_df.columns == [*docs_df.drop("Copy").columns, "copy"]
    row_counts = Counter(
        rows(mixed_df.withColumn("text", length("text")), "doc_id", "text", "copy")
    )
    assert {key[:2]: n for key, n in row_counts.items()} == {
        (1, 10**6): 2,
        (None, None): 1,
    }
    assert mix_sources(docs_df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mix_sources(docs_df, {"web": -1})


def test_rows_with_null_ids_are_sampled_independently(spark):
    docs_df = spark.range(4000).selectExpr(
        "bigint(null) doc_id", "'a' source", "string(id) text"
    )
    sampled_rows = rows(mix_sources(docs_df), "text")
    assert len(sampled_rows) == pytest.approx(4000, rel=0.05)
    assert len(set(sampled_rows)) == pytest.approx(4000 * (1 - math.exp(-1)), rel=0.05)
