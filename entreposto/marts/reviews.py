"""Customer review reports: terms, emotions and sentiment over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    split,
)

from entreposto.functions.contacts import usable_email
from entreposto.functions.dates import month_start
from entreposto.functions.numbers import safe_divide
from entreposto.functions.text import LABEL_SEPARATOR, emotion_label
from entreposto.operators.frames import with_parsed
from entreposto.operators.joins import as_of_join, lookup
from entreposto.operators.sentiment import TERMS
from entreposto.operators.survivorship import get_top_n_per_group
from entreposto.plans.reviews import COMPLAINT_STARS, stored_polarity
from entreposto.scratch import materialize

# Smoothing pseudo-count added to a term's review count, so rare terms cannot score highly.
COMPLAINT_PRIOR = 10
MIN_COMPLAINTS = 2


def review_measures() -> list[Column]:
    """Return aggregate expressions for review count, mean stored polarity and mean star rating."""
    return [
        count("*").alias("reviews"),
        safe_divide(F.sum(stored_polarity()), count("*")).alias("polaridade_media"),
        avg("estrelas").alias("estrelas_media"),
    ]


def frequent_terms(reviews: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top terms by review count per ``categoria``. Assumes distinct ``terms`` per review."""
    mentions = reviews.select("categoria", explode(TERMS).alias("termo"))
    term_counts = mentions.groupBy("categoria", "termo").agg(
        count("*").alias("reviews")
    )
    order_by = [desc("reviews"), col("termo")]
    top_terms = get_top_n_per_group(
        term_counts, ["categoria"], order_by, top_n, "posicao"
    )
    return top_terms.select("categoria", "posicao", "termo", "reviews")


def get_complaint_terms(reviews: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the terms most associated with low-rated reviews in each ``categoria``."""
    is_complaint = col("estrelas") <= COMPLAINT_STARS
    complaint_count = col("queixas")
    other_count = col("outras")
    term_scores = (
        reviews.select("categoria", "estrelas", explode(TERMS).alias("termo"))
        .groupBy("categoria", "termo")
        .agg(
            count_if(is_complaint).alias("queixas"),
            count_if(~is_complaint).alias("outras"),
        )
        .filter(complaint_count >= MIN_COMPLAINTS)
        .withColumn(
            "indice",
            complaint_count / (complaint_count + other_count + COMPLAINT_PRIOR),
        )
    )
    order_by = [desc("indice"), col("termo")]
    top_terms = get_top_n_per_group(
        term_scores, ["categoria"], order_by, top_n, "posicao"
    )
    return top_terms.select(
        "categoria", "posicao", "termo", "queixas", "outras", "indice"
    )


def compute_emotion_shares(reviews: DataFrame, label: Column) -> DataFrame:
    """Split ``label`` into emotions and compute each emotion's share of all mentions."""
    emotion_stats = materialize(
        reviews.select(
            "estrelas", explode(split(label, LABEL_SEPARATOR)).alias("emocao")
        )
        .groupBy("emocao")
        .agg(count("*").alias("reviews"), avg("estrelas").alias("estrelas_media"))
    )
    share = col("reviews") / emotion_stats.agg(F.sum("reviews")).scalar()
    return emotion_stats.select(
        "emocao", "reviews", share.alias("quota"), "estrelas_media"
    )


def compute_polarity_trend(scored_reviews: DataFrame) -> DataFrame:
    """Compute monthly sentiment and its month-over-month change (null if the prior month has no data)."""
    monthly_stats = materialize(
        scored_reviews.groupBy(month_start("data").alias("mes")).agg(*review_measures())
    )
    previous_month = monthly_stats.select(
        add_months("mes", 1).alias("mes"), col("polaridade_media").alias("_before")
    )
    change = col("polaridade_media") - col("_before")
    return monthly_stats.join(previous_month, "mes", "left").select(
        *monthly_stats.columns, change.alias("variacao")
    )


def compute_rating_agreement(scored_reviews: DataFrame) -> DataFrame:
    """Compute the distribution of emotion labels for each star rating."""
    label_counts = scored_reviews.groupBy(
        "estrelas", emotion_label(col("polaridade")).alias("emocao")
    ).agg(
        count("*").alias("reviews"),
        count_if(col("palavras_pontuadas") == 0).alias("sem_palavras"),
    )
    reviews_per_rating = F.sum("reviews").over(Window.partitionBy("estrelas"))
    return label_counts.withColumn("quota", col("reviews") / reviews_per_rating)


def find_verified_purchases(
    reviews: DataFrame, accounts: DataFrame, sales: DataFrame, items: DataFrame
) -> DataFrame:
    """Match each review to the latest prior online purchase with the same email and product."""
    reviews = materialize(reviews.select("review_id", "email", "produto_id", "data"))
    account_emails = with_parsed(
        accounts.select("cliente_id", "email"), email=usable_email(col("email"))
    )
    reviewer_accounts = lookup(
        account_emails, reviews.select("email").distinct(), "email", "left_semi"
    )
    reviewer_sales = lookup(sales, reviewer_accounts, "cliente_id", "inner")
    purchases = (
        lookup(items, reviewer_sales, "venda_id", "inner")
        .groupBy("email", "produto_id", col("data_venda").alias("data"))
        .agg(F.max("venda_id").alias("venda_id"))
        .withColumn("_bought", col("data"))
    )
    return as_of_join(reviews, purchases, ["email", "produto_id"], "data").select(
        "review_id",
        col("venda_id").isNotNull().alias("verificada"),
        "venda_id",
        datediff("data", "_bought").alias("dias"),
    )
