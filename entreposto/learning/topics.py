"""Topic modelling of reviews with latent Dirichlet allocation (LDA)."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from entreposto.functions.text import join_labels
from entreposto.learning.dirichlet import fit_topics, dominant_topic
from entreposto.operators.sentiment import TERMS
from entreposto.operators.survivorship import get_top_n_per_group
from entreposto.scratch import materialize

# Topic id assigned to reviews that have no terms.
NO_TOPIC = 0
# Terms are hashed into this many features, so there is no vocabulary to store or truncate.
NUM_HASH_FEATURES = 2**14


def discover_topics(
    reviews: DataFrame,
    topics: int = 8,
    terms_shown: int = 8,
    iterations: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Return one row per topic with its top terms, review count, review share and mean rating.

    ``reviews`` must have ``terms`` and a nullable ``estrelas``. Each review is assigned its
    dominant topic, or :data:`NO_TOPIC` if it has no terms, so the counts cover all reviews. Each
    iteration trains on a batch the size of the full table (Hoffman, Blei and Bach, 2010).
    """
    docs = materialize(reviews.select("estrelas", array_distinct(TERMS).alias(TERMS)))
    topic = lit(NO_TOPIC)
    has_terms = size(TERMS) > 0
    if not docs.filter(has_terms).isEmpty():
        hashing_tf = HashingTF(
            numFeatures=NUM_HASH_FEATURES, inputCol=TERMS, outputCol="features"
        )
        docs = hashing_tf.transform(docs)
        model = fit_topics(
            docs.filter(has_terms),
            topics,
            iterations,
            # Keep both small, or unused hash features would outweigh the used ones.
            learning_offset=0.001,
            topic_concentration=0.01,
            seed=seed,
        )
        predicted_topic = dominant_topic(docs.sparkSession, model, "features")
        topic = when(has_terms, predicted_topic).otherwise(topic)
    assignments = materialize(
        docs.select(topic.cast("int").alias("topico"), "estrelas", TERMS)
    )

    topic_stats = assignments.groupBy("topico").agg(
        count("*").alias("reviews"),
        (count("*") / assignments.count()).alias("quota"),
        avg("estrelas").alias("estrelas_media"),
    )
    return topic_stats.join(
        _get_top_terms(assignments, terms_shown), "topico", "left"
    ).select(
        "topico", join_labels(col("termos")).alias("termos"), *topic_stats.columns[1:]
    )


def _get_top_terms(assignments: DataFrame, n: int) -> DataFrame:
    """Return each topic's top terms by review count times the topic's share of that term."""
    mentions = assignments.select("topico", explode(TERMS).alias("term"))
    term_counts = mentions.groupBy("topico", "term").count()
    term_total = F.sum("count").over(Window.partitionBy("term"))
    scored = term_counts.withColumn("score", col("count") / term_total * col("count"))
    top_terms = get_top_n_per_group(
        scored, ["topico"], [desc("score"), col("term")], n, "place"
    )
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return top_terms.groupBy("topico").agg(sorted_terms.alias("termos"))
