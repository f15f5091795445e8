"""Reviews: validation, the feedback dimension and the review facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from entreposto.functions.contacts import usable_email
from entreposto.functions.dates import readable_date
from entreposto.functions.lists import most_frequent
from entreposto.functions.numbers import integer_part
from entreposto.functions.text import emotion_label, join_labels, words
from entreposto.operators.frames import with_parsed
from entreposto.operators.identity import EMAIL, resolve_by_email
from entreposto.operators.joins import (
    lookup,
    prefilter_by_key,
    with_match_flag,
    within_range_of,
)
from entreposto.operators.numbering import number_rows
from entreposto.operators.screening import Rejects, ValidationResult, validate_rows
from entreposto.operators.sentiment import TERMS, WORDS, with_polarity, with_terms
from entreposto.plans.sales import Dimensions
from entreposto.plans.zones import with_zone
from entreposto.scratch import materialize
from entreposto.sources.tables import Sources
from entreposto.warehouse.keys import REVIEW, KeyStore
from entreposto.warehouse.model import FEEDBACK_KEYS
from entreposto.warehouse.store import Warehouse

ENTITY = "tf_reviews"

TOP_TERMS = 3
# A review with at most this many stars is a complaint.
COMPLAINT_STARS = 2


def _with_typed_columns(reviews: DataFrame) -> DataFrame:
    stars = coalesce(integer_part(col("rating")), lit(0))
    return with_parsed(reviews, _day=readable_date(col("data")), _stars=stars)


def _validation_rules() -> dict[str, Column]:
    return {
        "Data invalida": col("_day").isNull(),
        "Rating invalido": ~col("_stars").between(1, 5),
    }


def validate_reviews(reviews: DataFrame) -> ValidationResult:
    """Reject reviews without a parseable date or with a rating whose integer part is not 1 to 5."""
    return validate_rows(_with_typed_columns(reviews), _validation_rules())


def review_rejects(reviews: ValidationResult) -> Rejects:
    return reviews.rejects(ENTITY, "review_id")


def to_typed_reviews(reviews: ValidationResult) -> DataFrame:
    """Return the accepted reviews with typed columns."""
    return reviews.accepted.select(
        "review_id",
        usable_email(col("email")).alias("email"),
        col("id_produto").alias("produto_id"),
        col("_day").alias("data"),
        col("_stars").try_cast("int").alias("estrelas"),
        "review",
    )


def get_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews that pass :func:`validate_reviews`, with typed columns."""
    return to_typed_reviews(validate_reviews(reviews))


def tokenize_reviews(reviews: DataFrame, *keep: str) -> DataFrame:
    """Return each review's id, ``keep`` columns and tokens, as input for the text operators."""
    return reviews.select("review_id", *keep, words(col("review")).alias(WORDS))


def extract_valid_review_terms(sources: Sources) -> DataFrame:
    """Return ``produto_id``, ``estrelas`` and ``terms`` for each valid review."""
    tokenized = tokenize_reviews(
        get_valid_reviews(sources["reviews"]), "produto_id", "estrelas"
    )
    return with_terms(tokenized, sources["stop_words"])


def extract_all_review_terms(sources: Sources) -> DataFrame:
    """Return ``terms`` and ``estrelas`` for every review. Invalid ratings become null."""
    stars = when(col("_stars").between(1, 5), col("_stars")).cast("int")
    reviews = _with_typed_columns(sources["reviews"]).withColumn("estrelas", stars)
    return with_terms(tokenize_reviews(reviews, "estrelas"), sources["stop_words"])


def score_reviews(sources: Sources, *keep: str) -> DataFrame:
    """Return the ``keep`` columns and unrounded polarity of each valid review."""
    tokenized = tokenize_reviews(get_valid_reviews(sources["reviews"]), *keep)
    return with_polarity(tokenized, sources["polarity_lexicon"])


def stored_polarity() -> Column:
    """Round ``polaridade`` to the warehouse's two decimal places, with ties away from zero."""
    return F.round("polaridade", 2).cast("decimal(8,2)").alias("polaridade")


def top_terms() -> Column:
    return most_frequent(col(TERMS), TOP_TERMS)


def compute_polarities(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each review's id and rounded ``polaridade``."""
    return with_polarity(tokenize_reviews(reviews), lexicon).select(
        "review_id", stored_polarity()
    )


def extract_review_features(
    reviews: DataFrame, sources: Sources, *keep: str
) -> DataFrame:
    """Extract ``top3termos``, ``top3emocoes`` and rounded ``polaridade`` in a single pass."""
    terms = with_terms(tokenize_reviews(reviews, *keep), sources["stop_words"])
    with_top_terms = terms.withColumn("top3termos", join_labels(top_terms())).drop(
        TERMS
    )
    return with_polarity(with_top_terms, sources["polarity_lexicon"]).select(
        "review_id",
        *keep,
        stored_polarity(),
        "top3termos",
        emotion_label(col("polaridade")).alias("top3emocoes"),
    )


def assign_feedback_keys(warehouse: Warehouse, reviews: DataFrame) -> DataFrame:
    """Add ``feedback_id``: reuse stored keys, and assign and persist new ones in review id order."""
    last_id = warehouse.last_key(FEEDBACK_KEYS, "feedback_id")
    existing_keys = warehouse.read(FEEDBACK_KEYS)
    if last_id:
        reviews = materialize(reviews)
        existing_keys = existing_keys.filter(within_range_of(reviews, "review_id"))
    joined = reviews.join(existing_keys, "review_id", "left")
    is_new = isnull("feedback_id")
    numbered = number_rows(
        joined, ["review_id"], "_next", after=last_id, where=is_new
    ).rows
    feedback = numbered.withColumn("feedback_id", coalesce("feedback_id", "_next"))
    warehouse.append(FEEDBACK_KEYS, feedback.filter(isnotnull("_next")))
    return feedback.drop("_next")


def build_author_records(reviews: DataFrame) -> DataFrame:
    """Prepare reviews for identity resolution, dropping the text to keep it out of the joins."""
    keyed = with_parsed(reviews, **{EMAIL: usable_email(col("email"))})
    return keyed.select("review_id", EMAIL, "id_produto", "data", "rating")


def with_author_keys(key_store: KeyStore, reviews: DataFrame) -> DataFrame:
    """Return review records with the author's ``sk``, resolved from the current email registry.

    Keys stored for previously loaded reviews are ignored, because the review may have since been
    corrected or its email reassigned to another customer.
    """
    has_history = key_store.has_seen(REVIEW)
    authors = key_store.assign(
        REVIEW, build_author_records(reviews), "review_id", resolve_by_email
    )
    if not has_history:
        return authors
    return lookup(
        authors.drop("sk"),
        prefilter_by_key(key_store.emails(), authors, EMAIL).candidates,
        EMAIL,
    )


def validate_review_facts(
    reviews: DataFrame, dimensions: Dimensions
) -> ValidationResult:
    """Validate reviews that have an author ``sk`` column, using the merged customer's zone."""
    authors = with_zone(dimensions.customers, dimensions.zones).select(
        col("cliente_id").alias("sk"), col("zona_id").alias("_zone")
    )
    products = dimensions.products.select(col("produto_id").alias("id_produto"))
    return validate_rows(
        with_match_flag(
            lookup(_with_typed_columns(reviews), authors, "sk"),
            products,
            "id_produto",
            "_is_product",
        ),
        {
            "Cliente sem distrito ou Zona inexistente": col("_zone").isNull(),
            **_validation_rules(),
            "Produto inexistente": ~col("_is_product"),
        },
    )


def get_fact_rejects(validated: ValidationResult, reviews: DataFrame) -> Rejects:
    """Return the raw ``reviews`` rejected by :func:`validate_review_facts`."""
    return review_rejects(validated.traced_to(reviews, "review_id"))


def review_facts(reviews: ValidationResult, feedback: DataFrame) -> DataFrame:
    """Build fact rows for accepted reviews, joining the key and polarity from ``feedback``."""
    scores = feedback.select("review_id", "feedback_id", "polaridade")
    return reviews.accepted.join(scores, "review_id").select(
        col("id_produto").alias("produto_id"),
        col("sk").alias("cliente_id"),
        col("_day").alias("data"),
        col("_zone").alias("zona_id"),
        "feedback_id",
        "polaridade",
        col("_stars").try_cast("int").alias("estrelas"),
    )
