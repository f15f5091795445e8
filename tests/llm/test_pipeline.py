import random
from collections import Counter

import pytest

import corpus_pipeline
from entreposto.scratch import materialize
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows, measure_shuffle_bytes

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "component_id",
    "copy",
    "tokens",
    "key",
    "digest",
    "row",
)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a labelled corpus where every fourth of the first 200 documents has a synthetic toxic word."""
    rng = random.Random(0)
    dataset_dir = tmp_path_factory.mktemp("corpus")
    long_text = generate_random_text(rng, 30_000)
    values = [
        (i, generate_random_text(rng, 50) + " zarful" * (i % 4 == 0))
        for i in range(200)
    ]
    values += [
        (200, values[1][1].upper()),
        (201, long_text),
        (202, f"{long_text} more"),
    ]
    values += [(203, None), (204, ""), (205, "twice"), (205, "twice"), (None, "no id")]
    docs = [
        (doc_id, text, None, rng.choice(["a", "b", None]), None)
        for doc_id, text in values
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, docs), *CONFLICTING_COLUMNS
    )
    docs_df.write.parquet(str(dataset_dir / "documents.parquet"))
    labels = create_df(
        spark, "doc_id bigint, toxic int", [(i, int(i % 4 == 0)) for i in range(150)]
    )
    labels.write.parquet(str(dataset_dir / "labels.parquet"))
    return str(dataset_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    input_docs = docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_docs.dtypes
        id_counts[name] = Counter(doc_id for (doc_id,) in rows(docs, "doc_id"))

    non_toxic_ids = [i for i in range(206) if i % 4 or i >= 200]
    assert id_counts["toxicity"] == Counter([*non_toxic_ids, 205, None])
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == Counter([1, 203, 205])
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter([202])
    assert (
        id_counts["mixing"].keys() < id_counts["near_dedup"].keys()
        and max(id_counts["mixing"].values()) > 1
    )
    pieces = corpus_pipeline.run(spark, corpus_dir)
    assert all(
        len(row.tokens) == row.capacity for row in pieces.filter("offset = 0").collect()
    )
    first_pieces = pieces.filter("token_start = 0")
    assert (
        Counter(doc_id for (doc_id,) in rows(first_pieces, "doc_id"))
        == id_counts["mixing"]
    )


def test_texts_with_duplicate_or_null_ids_are_filtered_independently(spark, corpus_dir):
    # Synthetic data: distinct texts, then a toxic text, an exact duplicate and a near duplicate.
    distinct_docs = [
        (doc_id, f"{word} text of {doc_id}")
        for doc_id in (None, 300)
        for word in ("one", "another")
    ]
    values = distinct_docs + [(doc_id, "zarful") for doc_id in (None, 300)]
    values += [
        (None, "ONE TEXT OF 300"),
        (None, "another  text of 300"),
        *distinct_docs,
    ]
    labelled_docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").filter(
        "doc_id < 150"
    )
    docs = labelled_docs.select("doc_id", "text").union(
        create_df(spark, TEXTS_SCHEMA, values)
    )
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = materialize(stage(spark, docs, corpus_dir))
    assert Counter(rows(docs.filter("doc_id IS NULL OR doc_id = 300"))) == Counter(
        distinct_docs
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, corpus_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, create_df(spark, DOCUMENTS_SCHEMA, []), corpus_dir).count() == 0


@pytest.mark.parametrize("name", ["toxicity", "exact_dedup", "near_dedup"])
def test_filter_does_not_shuffle_retained_texts(spark, corpus_dir, name):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").filter("doc_id < 202")
    long_text = docs.filter("doc_id = 201").first().text
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    assert measure_shuffle_bytes(filtered_df) < len(long_text) / 2
    assert (
        long_text in {row.text for row in filtered_df.collect()}
        and len(filtered_df.collect()) < 202
    )
