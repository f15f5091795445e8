"""Tests for model accuracy on held-out data."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.sql.functions import col, when

from entreposto.jobs import models
from entreposto.learning import dirichlet, forecast, matching, ratings, segments, topics
from entreposto.plans.customers import clean_records
from entreposto.plans.sold_units import get_online_items_with_category
from entreposto.sources.tables import Sources
from tests.small_shop import ARRIVED_AT
from tests.support import connect_duckdb, create_df, rows, run_reference_sql


@pytest.fixture
def medium(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(("scale", "gain"), [("sf0.01", 0.1), ("sf0.1", 0.2)])
def test_rating_model_beats_mean_baseline_on_holdout(
    spark, data_dir, warehouse, scale, gain
):
    input_dir = str(data_dir / scale)
    reviews = run_reference_sql(
        connect_duckdb(input_dir),
        "staged_reviews",
        "review_id, estrelas, year(data) >= 2025",
    )
    train_mean = np.mean([stars for _, stars, is_holdout in reviews if not is_holdout])
    results = rows(
        models.learned_rating_from_text(spark, input_dir, warehouse.folder.path)
    )
    assert [row[:2] for row in results] == [row[:2] for row in reviews if row[2]]
    labels, predictions = np.array([row[1:] for row in results]).T
    rmse, baseline_rmse = (
        np.sqrt(np.mean((labels - pred) ** 2)) for pred in (predictions, train_mean)
    )
    assert (
        1 <= predictions.min()
        and predictions.max() <= 5
        and rmse < (1 - gain) * baseline_rmse
    )
    [metrics] = rows(warehouse.read(ratings.RATING_ERRORS))
    assert metrics == pytest.approx((len(labels), rmse, baseline_rmse))


@pytest.mark.parametrize(("examples", "stars"), [([], 3.0), ([(4, [])], 4.0)])
def test_rating_model_falls_back_to_baseline_without_training_text(
    spark, examples, stars
):
    schema = "estrelas int, words array<string>"
    model = ratings.train_rating_model(create_df(spark, schema, examples))
    predictions_df = ratings.predict_ratings(
        model, create_df(spark, schema, [(5, ["bom"])])
    )
    assert rows(predictions_df) == [(5, stars)]


def test_predictions_depend_only_on_lowercased_text(spark, shop_with):
    def predict(rating):
        texts = {
            "same": "bateria boa",
            "twin": "bateria boa",
            "upper": "BATERIA Boa",
            "z": "não",
        }
        holdout = [
            (key, None, 10, "2025-3-1", text, rating, ARRIVED_AT)
            for key, text in texts.items()
        ]
        predictions_df = models.learned_rating_from_text(
            spark, shop_with(reviews=holdout)
        )
        return [stars for _, stars in rows(predictions_df, "review_id", "previsto")]

    original, duplicate, uppercase, different = predictions = predict("1")
    assert original == duplicate == uppercase != different
    assert predict("5") == predictions


def test_learned_polarities_agree_with_held_out_lexicon(spark, data_dir):
    lexicon = rows(models.learned_polarity_lexicon(spark, str(data_dir / "sf0.1")))
    assert all(
        review_count >= 5 and -1 <= learned <= 1
        for _, review_count, _, learned in lexicon
    )
    strong_polarities = [
        row[2:] for row in lexicon if row[1] >= 50 and abs(row[2] or 0) >= 0.5
    ]
    assert len(strong_polarities) >= 10
    assert (
        np.mean(
            [(expected > 0) == (learned > 0) for expected, learned in strong_polarities]
        )
        >= 0.9
    )


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(1)
    topic_terms = {
        1: ["atraso", "caixa", "entrega", "envio"],
        5: ["brilho", "cor", "ecrã", "imagem"],
    }
    documents = [
        (stars, rng.sample(topic_terms[stars], 3)) for stars in [1] * 100 + [5] * 300
    ]
    reviews_df = create_df(
        spark, "estrelas int, terms array<string>", [*documents, (3, [])]
    )
    actual = rows(topics.discover_topics(reviews_df, topics=2, terms_shown=4))
    summaries = sorted(
        (sorted(terms.split(", ")), *stats) for _, terms, *stats in actual
    )
    assert summaries == [
        (topic_terms[1], 100, 100 / 401, 1.0),
        (topic_terms[5], 300, 300 / 401, 5.0),
        (["n/a"], 1, 1 / 401, 3.0),
    ]


def test_batch_topic_inference_matches_spark_ml_lda(spark):
    rng = random.Random(1)
    documents = [
        (i, [f"w{i % 3 * 20 + rng.randrange(30)}" for _ in range([1, 4, 5, 60][i % 4])])
        for i in range(300)
    ]
    hashing_tf = HashingTF(numFeatures=128, inputCol="terms", outputCol="features")
    features_df = hashing_tf.transform(
        create_df(spark, "id int, terms array<string>", documents)
    )
    lda_params = {
        "subsamplingRate": 1.0,
        "learningOffset": 0.001,
        "topicConcentration": 0.01,
    }
    reference_model = LDA(k=3, maxIter=4, seed=1, **lda_params).fit(features_df)

    model = dirichlet.fit_topics(features_df, 3, 4, 0.001, 0.01, seed=1)
    assert model.topics == pytest.approx(reference_model.topicsMatrix().toArray().T)
    assert model.prior == pytest.approx(
        reference_model.estimatedDocConcentration().toArray()
    )
    distributions = rows(
        reference_model.transform(features_df), "id", "topicDistribution"
    )
    dominant_topics_df = features_df.select(
        "id", dirichlet.dominant_topic(spark, model, "features")
    )
    assert rows(dominant_topics_df) == [
        (i, dist.toArray().argmax() + 1) for i, dist in distributions
    ]


def test_topics_cover_all_reviews(spark, source_dir, empty_dir, duck):
    counts, shares = zip(
        *rows(models.learned_review_topics(spark, source_dir), "reviews", "quota")
    )
    assert sum(counts) == len(duck.table("reviews")) and len(counts) > 2
    assert sum(shares) == pytest.approx(1)
    assert rows(models.learned_review_topics(spark, empty_dir)) == []


def test_segments_are_compact_and_centroids_are_persisted(spark, medium, warehouse):
    buyers = rows(
        models.learned_customer_segments(spark, medium, warehouse.folder.path)
    )
    expected_rfm = connect_duckdb(medium).execute(
        "SELECT cliente_id, DATE '2026-01-01' - max(data_venda), count(*), sum(valor_total) "
        "FROM vendas GROUP BY ALL ORDER BY ALL"
    )
    assert [row[:4] for row in buyers] == expected_rfm.fetchall()
    _, recency, frequency, monetary, labels = np.array(buyers, dtype=float).T
    features = np.column_stack(
        [recency, np.log1p(frequency), np.log1p(monetary.clip(0))]
    )
    features, labels = (features - features.mean(0)) / features.std(0), labels.astype(
        int
    )
    centroids = np.array([features[labels == label].mean(0) for label in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert np.mean(distances.argmin(1) == labels) >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()
    stored = rows(warehouse.read(segments.SEGMENTS), "segmento", "centro")
    assert np.allclose([centroid for _, centroid in stored], centroids)


def test_forecast_beats_mean_baseline_without_data_leakage(spark, medium, warehouse):
    forecasts = rows(
        models.learned_sales_forecast(spark, medium, warehouse.folder.path)
    )
    [(count, error, baseline_error)] = rows(warehouse.read(forecast.FORECAST_ERRORS))
    assert error == pytest.approx(
        sum(abs(actual - pred) for *_, actual, pred in forecasts)
    )
    assert count == 13 and error < baseline_error

    cutoff = date(2025, 9, 29)
    items_df = get_online_items_with_category(Sources.parquet(spark, medium))
    train_only_forecasts = rows(
        forecast.forecast_units(items_df.filter(col("data_venda") < cutoff), cutoff)
    )
    assert [row[3] for row in train_only_forecasts] == pytest.approx(
        [row[3] for row in forecasts]
    )


def test_matching_recovers_masked_nifs(spark, medium):
    records_df = clean_records(Sources.parquet(spark, medium))
    is_masked = (col("fonte_id") == 1) & (col("origem_id") % 4 == 0)
    personal_nifs_df = records_df.filter(is_masked & (col("nif_key") != 999_999_999))
    ground_truth = dict(rows(personal_nifs_df, "origem_id", "nif_key"))
    masked_keys = {key: when(~is_masked, col(key)) for key in ("nif_key", "email_key")}
    matcher = matching.Matcher(records_df.withColumns(masked_keys))
    proposed = rows(
        matcher.propose(matcher.rules()).filter(is_masked), "origem_id", "nif"
    )
    is_correct = [
        nif == ground_truth[row_id]
        for row_id, nif in proposed
        if row_id in ground_truth
    ]
    assert np.mean(is_correct) >= 0.95 and sum(is_correct) >= 0.7 * len(ground_truth)


def test_matches_are_proposed_only_for_records_without_keys(spark, source_dir, duck):
    records = run_reference_sql(
        duck, "customer_records", "fonte_id, origem_id, nif_key, email_key"
    )
    keyless = {row[:2] for row in records if row[2:] == (None, None)}
    proposed = rows(
        models.learned_customer_matching(spark, source_dir), "fonte_id", "origem_id"
    )
    assert 0 < len(set(proposed)) == len(proposed) and set(proposed) <= keyless


def test_long_names_match_on_untruncated_surname(spark, shop_with):
    name_prefix = "Maria da Conceição Albuquerque de Vasconcelos e Castro"
    birth_date = date(1970, 1, 1)
    customers = [("Pinto", "501"), ("Rocha", "502")] * 20
    customers += [("Pinto", ""), ("Rocha", "")]
    accounts = [
        (
            account_id,
            f"{name_prefix} {surname}",
            nif,
            "",
            birth_date,
            "F",
            "Faro",
            None,
            ARRIVED_AT,
        )
        for account_id, (surname, nif) in enumerate(customers, 100)
    ]
    proposed_df = models.learned_customer_matching(spark, shop_with(clientes=accounts))
    assert rows(proposed_df, "origem_id", "nif") == [(140, 501), (141, 502)]
