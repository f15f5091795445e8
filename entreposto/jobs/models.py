"""Jobs that train models on the source data."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from entreposto.jobs import AS_OF
from entreposto.learning import forecast, matching, ratings, segments, topics
from entreposto.plans.customers import clean_records
from entreposto.plans.reviews import (
    extract_all_review_terms,
    tokenize_reviews,
    get_valid_reviews,
    extract_valid_review_terms,
)
from entreposto.plans.sold_units import get_online_items_with_category
from entreposto.scratch import materialize
from entreposto.sources.tables import Sources
from entreposto.warehouse.store import Warehouse


def learned_rating_from_text(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = date(2025, 1, 1),
) -> DataFrame:
    """Train on review text dated before ``cutoff`` and predict star ratings for the later reviews.

    The model is saved in the warehouse, along with the model and baseline errors.
    """
    valid_df = get_valid_reviews(Sources.parquet(spark, source_dir)["reviews"])
    train_df = tokenize_reviews(valid_df.filter(col("data") < cutoff), "estrelas")
    test_df = tokenize_reviews(valid_df.filter(col("data") >= cutoff), "estrelas")
    warehouse = Warehouse(spark, warehouse_dir)
    model_path = warehouse.folder / f"modelos/estrelas-{cutoff}-{uuid.uuid4().hex}"
    ratings.train_rating_model(train_df).save(model_path)
    predictions = materialize(
        ratings.predict_ratings(PipelineModel.load(model_path), test_df)
    )
    warehouse.append(
        ratings.RATING_ERRORS, ratings.rating_errors(predictions, train_df)
    )
    return predictions


def learned_polarity_lexicon(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Learn word polarities from star ratings, store them and join the reference lexicon."""
    sources = Sources.parquet(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace(
        ratings.LEARNED_LEXICON,
        ratings.learn_polarities(extract_valid_review_terms(sources)),
    )
    reference = sources["polarity_lexicon"].select(
        "word", col("polarity").cast("decimal(8,2)").alias("referencia")
    )
    joined = warehouse.read(ratings.LEARNED_LEXICON).join(reference, "word", "left")
    return joined.select("word", "reviews", "referencia", "polarity")


def learned_review_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a topic model and return each topic's top terms, share of reviews and mean rating."""
    return topics.discover_topics(
        extract_all_review_terms(Sources.parquet(spark, source_dir))
    )


def learned_customer_segments(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Segment online buyers by recency, frequency and monetary value (RFM); store the centroids."""
    activity = segments.buyer_activity(
        Sources.parquet(spark, source_dir)["vendas"], as_of
    )
    buyers = segments.segment_buyers(activity)
    Warehouse(spark, warehouse_dir).replace(
        segments.SEGMENTS, segments.describe_segments(buyers)
    )
    return buyers.drop("ponto")


def learned_sales_forecast(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = date(2025, 9, 29),
) -> DataFrame:
    """Forecast weekly online units per category for a quarter from ``cutoff``, alongside actuals.

    The model and baseline errors are stored in the warehouse.
    """
    items = get_online_items_with_category(Sources.parquet(spark, source_dir))
    weekly_forecast = materialize(forecast.forecast_units(items, cutoff))
    errors = forecast.forecast_errors(weekly_forecast)
    Warehouse(spark, warehouse_dir).append(forecast.FORECAST_ERRORS, errors)
    return weekly_forecast.drop("media")


def learned_customer_matching(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Propose a NIF for customer records without usable keys and store the learned match rules."""
    matcher = matching.Matcher(
        clean_records(Sources.parquet(spark, source_dir), whole_names=True)
    )
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace(matching.MATCH_RULES, matcher.rules())
    return matcher.propose(warehouse.read(matching.MATCH_RULES))
