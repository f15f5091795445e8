import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from entreposto.llm import jobs
from entreposto.llm.block_max import BlockMaxIndex
from entreposto.llm.neighbour_votes import Calibration
from entreposto.llm.toxicity import ToxicitySettings, score_toxicity
from tests.llm.corpus import generate_random_text, texts
from tests.support import create_df, rows

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic placeholders for abusive language.
TOXIC_WORDS = ["grobnik", "zarful", "plonkö"]


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    return [
        (
            i,
            " ".join(
                [
                    generate_random_text(rng, 40),
                    *rng.choices(TOXIC_WORDS, k=3 * (i % 4 == 0)),
                ]
            ),
        )
        for i in range(400)
    ]


@pytest.fixture
def labels(spark, examples):
    edge_cases = [(None, 1), (1, None), (2, 7), (4, 1), (10**6, 1)]
    return create_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in examples] + edge_cases,
    )


def test_index_matches_brute_force_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    dense = rng.geometric(0.3, (3000, 30)) * (rng.random((3000, 30)) < 0.1) / 4
    index = BlockMaxIndex(*dense.nonzero(), dense[dense > 0], block_examples=8)
    scored_runs, original_score = [], index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scored_runs.extend(args[0]) or original_score(*args),
    )
    total_runs = 0
    for size in [1, 2, 5, 30] * 10:
        terms = np.sort(rng.choice(30, size, False))
        weights = rng.integers(1, 4, size) / 2
        products = dense[:, terms] @ weights
        expected = np.argsort(-products, kind="stable")[:7]
        actual, scores = index.nearest(terms, weights, 7)
        assert (actual.tolist(), scores.tolist()) == (
            expected.tolist(),
            products[expected].tolist(),
        )
        total_runs += dense[:, terms].reshape(-1, 8, size).any(axis=1).sum()
    assert len(scored_runs) < total_runs
    assert not len(index.nearest(np.array([99]), np.array([1.0]), 7)[0])


def test_calibration_recovers_known_probabilities():
    rng = np.random.default_rng(0)
    votes = rng.exponential(3, (200_000, 2))
    true_probs = 1 / (1 + np.exp(2 + np.log1p(votes) @ [1, -3]))
    calibration = Calibration(
        votes, (rng.random(len(true_probs)) < true_probs).astype(int)
    )
    assert calibration.probabilities(votes) == pytest.approx(true_probs, abs=0.03)


def test_job_is_accurate_and_calibrated_on_held_out_labels(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    scores = jobs.toxicity_scores(spark, dataset_dir)
    held_out_df = scores.filter("held_out").join(
        jobs.read_table(spark, dataset_dir, "labels"), "doc_id"
    )
    score, predicted, toxic = np.array(
        rows(held_out_df, "score", "predicted", "toxic")
    ).T

    assert scores.count() == jobs.read_table(spark, dataset_dir, "documents").count()
    assert predicted[toxic == 1].mean() > 0.85 and toxic[predicted == 1].mean() > 0.95
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.015)


def test_evidence_matches_exact_tf_idf_neighbours(spark, examples, labels):
    docs = [*examples, (500, "Grobnik, GROBNIK and plonkö!")]
    result = score_toxicity(texts(spark, docs), labels).filter("doc_id = 500").first()

    counts = np.array(
        [[text.lower().count(word) for word in TOXIC_WORDS] for _, text in docs]
    )
    idf = 1 + np.log((1 + len(docs)) / (1 + (counts > 0).sum(axis=0)))
    vectors = (counts > 0) * (1 + np.log(counts.clip(1))) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)
    cosines = vectors[:-1] @ vectors[-1]
    assert [neighbour.cosine for neighbour in result.evidence] == pytest.approx(
        -np.sort(-cosines)[:15]
    )
    assert all(
        neighbour.cosine == pytest.approx(cosines[neighbour.doc_id])
        for neighbour in result.evidence
    )
    assert result.score > 0.9


def test_near_duplicates_of_toxic_text_do_not_make_benign_words_toxic(
    spark, examples, labels
):
    toxic_text = f"zarful {' '.join(f'plain{i}' for i in range(200))}"
    near_duplicates = [(i, f"{toxic_text} ending{i}") for i in range(600, 640)]
    labels = labels.union(
        create_df(spark, LABEL_SCHEMA, [(doc_id, 1) for doc_id, _ in near_duplicates])
    )
    scores = score_toxicity(
        texts(spark, [*examples, *near_duplicates, (700, "plain7 plain8")]), labels
    )
    assert rows(scores.filter("doc_id = 700"), "evidence") == [([],)]


def test_example_is_dropped_only_if_similar_to_a_retained_example(
    spark, examples, labels
):
    # Synthetic chain: similarity is 0.85 between adjacent texts and 0.72 between texts two apart.
    rng = random.Random(3)
    words = [
        "vexnor" if i % 10 == 0 else generate_random_text(rng, 1) for i in range(400)
    ]
    chain = [(900 + i, " ".join(words[8 * i : 8 * i + 104])) for i in range(24)]
    labels = labels.union(
        create_df(spark, LABEL_SCHEMA, [(doc_id, 1) for doc_id, _ in chain])
    )
    scores = score_toxicity(texts(spark, [*examples, *chain, (999, "vexnor")]), labels)
    evidence = scores.filter("doc_id = 999").first().evidence
    assert sorted(neighbour.doc_id for neighbour in evidence) == [
        doc_id for doc_id, _ in chain[::2]
    ]


def test_duplicate_id_votes_once_and_all_its_texts_are_scored(spark, examples, labels):
    rng = random.Random(2)
    same_id_docs = [
        (800, f"{generate_random_text(rng, 20)} zarful") for _ in range(200)
    ]
    labels = labels.union(create_df(spark, LABEL_SCHEMA, [(800, 1)]))
    scores = (
        score_toxicity(texts(spark, examples + same_id_docs), labels)
        .filter("doc_id = 800")
        .collect()
    )
    same_id_votes = [
        sum(neighbour.doc_id == 800 for neighbour in row.evidence) for row in scores
    ]
    assert same_id_votes == [1] * len(same_id_docs)


def test_handles_edge_case_rows(spark, examples, labels):
    long_toxic_text = f"{generate_random_text(random.Random(1), 200_000)} zarful"
    edge_cases = [
        (501, None),
        (502, ""),
        (503, long_toxic_text),
        (503, long_toxic_text),
        (None, "zarful"),
    ]
    docs = texts(spark, examples + edge_cases, "toxic", "score", "words", "digest")

    scores = score_toxicity(docs, labels, ToxicitySettings(max_postings=150))

    predictions = rows(scores.select("doc_id", col("score") >= 0.5))
    assert predictions[1:401] == [(i, i % 4 == 0) for i in range(400)]
    assert predictions[0] == (None, True)
    assert predictions[401:] == [(501, False), (502, False), (503, True), (503, True)]


def test_handles_empty_labels_or_documents(spark, labels):
    docs = texts(spark, [(1, "zarful")])
    ((score, evidence),) = rows(
        score_toxicity(docs, labels.limit(0)), "score", "evidence"
    )
    assert 0 < score < 0.5 and evidence == []
    assert score_toxicity(docs.limit(0), labels).count() == 0
