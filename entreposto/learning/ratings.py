"""Sentiment models trained on star ratings to supplement the lexicon."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_prepend,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    size,
    sqrt,
    tanh,
    zip_with,
)

from entreposto.operators.frames import with_parsed
from entreposto.operators.sentiment import TERMS, WORDS
from entreposto.scratch import materialize
from entreposto.warehouse.model import Table

RATING_ERRORS = Table(
    "avaliacao_estrelas", "reviews bigint, erro_modelo double, erro_media double"
)
LEARNED_LEXICON = Table(
    "lexico_aprendido", "word string, reviews bigint, polarity double", key=("word",)
)

NEUTRAL_STARS = 3.0

# N-grams are hashed into this many features, so there is no vocabulary to store or truncate.
NUM_HASH_FEATURES = 2**18


def _with_ngrams(reviews: DataFrame) -> DataFrame:
    """Build unigrams and bigrams so the model can distinguish ``bom`` from ``não bom``.

    An empty token is prepended to every text, so each row has at least one feature.
    """
    tokenised = with_parsed(reviews, **{WORDS: array_prepend(WORDS, "")})
    next_words = F.slice(WORDS, 2, size(WORDS))
    bigrams = zip_with(
        WORDS, next_words, lambda first, second: concat(first, lit(" "), second)
    )
    return tokenised.withColumn("phrases", concat(WORDS, array_compact(bigrams))).drop(
        WORDS
    )


def train_rating_model(reviews: DataFrame) -> PipelineModel:
    """Fit a ridge regression that predicts ``estrelas`` from ``words``."""
    examples = materialize(_with_ngrams(reviews).select("phrases", "estrelas"))
    example_count = examples.count()
    if not example_count:
        fallback_sql = f"SELECT *, DOUBLE({NEUTRAL_STARS}) AS prediction FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=fallback_sql)])
    stages = [
        HashingTF(
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
            inputCol="phrases",
            outputCol="present",
        ),
        Normalizer(inputCol="present", outputCol="features"),
        LinearRegression(
            labelCol="estrelas",
            solver="l-bfgs",
            maxIter=20,
            # Equivalent to a fixed prior: regularisation weakens as the training set grows.
            regParam=1 / example_count,
            standardization=False,
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def predict_ratings(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Replace the ``words`` column with ``previsto``, the predicted star rating."""
    # Round off floating-point noise that depends on the order of task aggregation during training.
    stars = greatest(lit(1.0), least(lit(5.0), F.round("prediction", 4)))
    scored = model.transform(_with_ngrams(reviews))
    return scored.select(*reviews.drop(WORDS).columns, stars.alias("previsto"))


def rating_errors(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return the RMSE of the model and of a baseline that always predicts the training mean."""
    mean_rating = training.agg(coalesce(avg("estrelas"), lit(NEUTRAL_STARS))).scalar()
    with_baseline = predictions.withColumns(
        {"modelo": col("previsto"), "media": mean_rating}
    )
    rmse_columns = (
        sqrt(avg((col(name) - col("estrelas")) ** 2)).alias(f"erro_{name}")
        for name in ("modelo", "media")
    )
    return with_baseline.agg(count("*").alias("reviews"), *rmse_columns)


def learn_polarities(
    reviews: DataFrame, min_reviews: int = 5, prior: int = 10
) -> DataFrame:
    """Estimate each term's polarity from how far its reviews' ratings deviate from the mean.

    ``prior`` is a pseudocount of reviews at the mean rating, which shrinks rare terms towards 0.
    """
    mean_rating = reviews.agg(avg("estrelas")).scalar()
    term_stats = (
        reviews.select("estrelas", explode(array_distinct(TERMS)).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("reviews"), F.sum("estrelas").alias("_stars"))
        .filter(col("reviews") >= min_reviews)
    )
    deviation = (col("_stars") - col("reviews") * mean_rating) / (
        col("reviews") + prior
    )
    return term_stats.select("word", "reviews", tanh(deviation).alias("polarity"))
