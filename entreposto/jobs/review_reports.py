"""Text analytics and reports on the reviews, computed from the sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_join, col, size

from entreposto.functions.text import emotion_label, join_labels
from entreposto.marts import estimates, reviews
from entreposto.operators import sentiment
from entreposto.operators.sentiment import TERMS, WORDS
from entreposto.plans.products import with_category
from entreposto.plans.reviews import (
    tokenize_reviews,
    score_reviews,
    top_terms,
    get_valid_reviews,
    extract_valid_review_terms,
)
from entreposto.sources.tables import Sources


def _extract_review_terms(sources: Sources) -> DataFrame:
    return sentiment.with_terms(
        tokenize_reviews(sources["reviews"]), sources["stop_words"]
    )


def _terms_by_category(sources: Sources, terms_expr: Column) -> DataFrame:
    terms = extract_valid_review_terms(sources).select(
        "produto_id", "estrelas", terms_expr.alias(TERMS)
    )
    return with_category(terms, sources["produtos"])


def review_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each review's cleaned tokens and the terms left after stop word removal."""
    return _extract_review_terms(Sources.parquet(spark, source_dir)).select(
        "review_id",
        array_join(WORDS, " ").alias("palavras"),
        array_join(TERMS, " ").alias("termos"),
        size(TERMS).alias("n_termos"),
    )


def review_polarity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each review's lexicon-based polarity (-1 to 1) and the matching emotion label."""
    sources = Sources.parquet(spark, source_dir)
    scored = sentiment.with_polarity(
        tokenize_reviews(sources["reviews"]), sources["polarity_lexicon"]
    )
    score = col("polaridade")
    return scored.withColumns(
        {"polaridade": score.cast("double"), "emocao": emotion_label(score)}
    )


def review_compound_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a normalized compound score per review that grows with its total sentiment."""
    sources = Sources.parquet(spark, source_dir)
    tokenized = tokenize_reviews(sources["reviews"])
    return sentiment.with_compound_score(tokenized, sources["polarity_lexicon"])


def review_top_emotions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each review's top three emotions according to the emotion lexicon."""
    sources = Sources.parquet(spark, source_dir)
    tokenized = tokenize_reviews(sources["reviews"])
    ranked = sentiment.with_top_emotions(tokenized, sources["emotion_lexicon"])
    return ranked.withColumn("emocoes", join_labels(col("emocoes")))


def frequent_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten terms per product category that most often rank in a review's top three."""
    sources = Sources.parquet(spark, source_dir)
    return reviews.frequent_terms(_terms_by_category(sources, top_terms()))


def complaint_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten terms per product category most associated with low ratings."""
    sources = Sources.parquet(spark, source_dir)
    return reviews.get_complaint_terms(
        _terms_by_category(sources, array_distinct(TERMS))
    )


def approx_frequent_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the heavy-hitter terms across all reviews with their counts, for a word cloud."""
    return estimates.find_heavy_hitter_terms(
        _extract_review_terms(Sources.parquet(spark, source_dir))
    )


def negative_feedback_emotions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the frequency of each emotion among reviews with negative polarity."""
    scored = score_reviews(Sources.parquet(spark, source_dir), "estrelas")
    polarity = col("polaridade")
    return reviews.compute_emotion_shares(
        scored.filter(polarity < 0), emotion_label(polarity)
    )


def polarity_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the monthly mean polarity and rating, with the month-over-month change."""
    sources = Sources.parquet(spark, source_dir)
    return reviews.compute_polarity_trend(score_reviews(sources, "data", "estrelas"))


def rating_polarity_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure agreement between text polarity and star ratings to evaluate the lexicon."""
    return reviews.compute_rating_agreement(
        score_reviews(Sources.parquet(spark, source_dir), "estrelas")
    )


def verified_purchase_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag reviews whose author had bought the product online, with the time since purchase."""
    sources = Sources.parquet(spark, source_dir)
    return reviews.find_verified_purchases(
        get_valid_reviews(sources["reviews"]),
        sources["clientes"],
        sources["vendas"],
        sources["venda_produto"],
    )
