"""Score incoming reviews and raise alerts for products with a high share of negative reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, explode, floor, lit, sequence

from entreposto.functions.dates import week_start
from entreposto.operators.joins import get_new_rows, within_range_of
from entreposto.operators.numbering import number_rows
from entreposto.plans.reviews import (
    COMPLAINT_STARS,
    extract_review_features,
    review_rejects,
    validate_reviews,
    to_typed_reviews,
    get_valid_reviews,
)
from entreposto.sources.tables import Sources
from entreposto.streaming.inbox import FileStreamSource
from entreposto.streaming.sinks import Sink
from entreposto.streaming.totals import maintain_running_totals
from entreposto.warehouse.model import Table
from entreposto.warehouse.quarantine import quarantine_rejects
from entreposto.warehouse.store import Warehouse

SCORED_REVIEWS = Table(
    "reviews_pontuadas",
    "review_id string, feedback_id bigint, produto_id bigint, data date, estrelas int, "
    "polaridade decimal(8,2), top3termos string, top3emocoes string",
    key=("review_id",),
)

_PERIOD_COUNTS = Sink(
    "alertas_contagens",
    "produto_id bigint, inicio date, reviews bigint, negativas bigint",
    key=("produto_id", "inicio"),
)
_PRODUCTS_PER_BUCKET = 4096

PERIOD_WEEKS = 4
MIN_NEGATIVE = 2


def score_reviews(
    sources: Sources, warehouse: Warehouse, reviews: FileStreamSource
) -> None:
    """Append each valid review to :data:`SCORED_REVIEWS` exactly once and quarantine the rest."""

    def load_batch(batch_df: DataFrame, batch_name: str) -> None:
        validated = validate_reviews(batch_df)
        quarantine_rejects(warehouse, review_rejects(validated))
        existing = warehouse.read(SCORED_REVIEWS).filter(
            within_range_of(batch_df, "review_id")
        )
        new_reviews = get_new_rows(to_typed_reviews(validated), existing, "review_id")
        features = extract_review_features(
            new_reviews.dropDuplicates(["review_id"]),
            sources,
            "produto_id",
            "data",
            "estrelas",
        )
        last_id = warehouse.last_key(SCORED_REVIEWS, "feedback_id")
        numbered = number_rows(features, ["review_id"], "feedback_id", after=last_id)
        warehouse.append(SCORED_REVIEWS, numbered.rows, batch_name)

    reviews.load_into(warehouse, SCORED_REVIEWS, load_batch)


def watch_negative_reviews(warehouse: Warehouse, reviews: FileStreamSource) -> None:
    """Count total and negative reviews per product in four-week windows starting each Monday."""
    ratings = (
        get_valid_reviews(reviews.stream())
        .select("produto_id", "data", "estrelas")
        .dropna()
    )
    week_offsets = sequence(lit(0), lit(PERIOD_WEEKS - 1))
    windowed_ratings = ratings.withColumn("_back", explode(week_offsets)).select(
        "produto_id",
        date_sub(week_start("data"), 7 * col("_back")).alias("inicio"),
        lit(1).alias("reviews"),
        (col("estrelas") <= COMPLAINT_STARS).cast("int").alias("negativas"),
    )
    product_bucket = floor(col("produto_id") / _PRODUCTS_PER_BUCKET)
    maintain_running_totals(
        warehouse, _PERIOD_COUNTS, windowed_ratings, "inicio", product_bucket
    )


def alerts(warehouse: Warehouse) -> DataFrame:
    """Return the windows in which at least half of a product's reviews are negative.

    An alert needs at least :data:`MIN_NEGATIVE` negative reviews. Later reviews can clear it.
    """
    negative_count = col("negativas")
    should_alert = (negative_count >= MIN_NEGATIVE) & (
        2 * negative_count >= col("reviews")
    )
    return _PERIOD_COUNTS.read(warehouse).filter(should_alert)
