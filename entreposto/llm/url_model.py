"""Gradient-boosted tree classifier that scores URLs on their lexical features.

The trees are trained with Spark ML and then compiled to a single SQL expression, so features and
scores are both computed by built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from entreposto.llm.columns import null_to_empty, url_host, url_path
from entreposto.scratch import materialize, make_scratch_path

_SUFFIX_FEATURES = ("suffix_share", "suffix_block_rate")
# Pseudo-count that smooths each suffix's block rate towards the global block rate.
_SUFFIX_PRIOR = 20


def lexical_features(url: Column) -> dict[str, Column]:
    """Return a URL's numeric lexical features, keyed by name. Null is treated as empty."""
    text = null_to_empty(url)
    host = url_host(url)
    path = url_path(url)
    query = regexp_extract(text, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": length(text),
        "host_length": length(host),
        "host_labels": regexp_count(host, lit(r"[^.]+")),
        "host_hyphens": regexp_count(host, lit("-")),
        "depth": regexp_count(path, lit(r"[^/]+")),
        "digit_ratio": regexp_count(text, lit("[0-9]"))
        / greatest(length(text), lit(1)),
        "entropy": _entropy(text),
        "parameters": regexp_count(query, lit(r"[^&]+")),
        "suffix_length": length(_suffix(url)),
    }


@dataclass(frozen=True)
class UrlModel:
    """A trained model: a SQL expression for the log-odds of blocking, and host suffix statistics."""

    log_odds: str
    suffixes: DataFrame
    block_rate: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        max_examples: int = 100_000,
        num_trees: int = 12,
        max_depth: int = 3,
        learning_rate: float = 0.3,
    ) -> UrlModel:
        """Train on ``(url, blocked)`` rows, uniformly sampling up to ``max_examples`` distinct URLs.

        Rows with nulls are dropped, and a URL with conflicting labels is treated as blocked. A
        single-class sample gives a constant score; an empty sample gives a model that blocks nothing.
        """
        sample = materialize(
            labelled_df.select("url", col("blocked").cast("int"))
            .dropna()
            .groupBy("url")
            .agg(F.max("blocked").alias("label"))
            .orderBy(xxhash64("url"), "url")
            .limit(max_examples)
        )
        num_examples, num_blocked = sample.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        block_rate = num_blocked / max(num_examples, 1)
        smoothed_rate = (F.sum("label") + _SUFFIX_PRIOR * block_rate) / (
            count("*") + _SUFFIX_PRIOR
        )
        suffix_stats = sample.groupBy(
            xxhash64(_suffix(col("url"))).alias("suffix")
        ).agg(
            (count("*") / max(num_examples, 1)).alias("suffix_share"),
            smoothed_rate.alias("suffix_block_rate"),
        )
        constant_model = cls(
            "double('inf')" if num_blocked else "double('-inf')",
            suffix_stats,
            block_rate,
        )
        if num_blocked in (0, num_examples):
            return constant_model

        features_df = constant_model._with_features(sample).select(
            "row.label", "features.*"
        )
        feature_names = features_df.columns[1:]
        train_df = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(materialize(features_df))
        gbt = GBTClassifier(
            maxIter=num_trees, maxDepth=max_depth, stepSize=learning_rate, seed=0
        )
        return cls(
            _trees_to_sql(labelled_df.sparkSession, gbt.fit(train_df), feature_names),
            suffix_stats,
            block_rate,
        )

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the row's ``url`` should be blocked."""
        features_df = self._with_features(df.drop("score")).select("row", "features.*")
        return features_df.select(
            "row.*", (1 / (1 + exp(-expr(self.log_odds)))).alias("score")
        )

    def _with_features(self, df: DataFrame) -> DataFrame:
        """Return ``row`` and ``features`` structs. The sample size bounds the broadcast suffix table."""
        url = col("row.url")
        features = lexical_features(url) | {
            name: coalesce(name, lit(default))
            for name, default in zip(_SUFFIX_FEATURES, (0.0, self.block_rate))
        }
        feature_struct = struct(
            *(value.cast("double").alias(name) for name, value in features.items())
        )
        return (
            df.select(struct("*").alias("row"))
            .withColumn("suffix", xxhash64(_suffix(url)))
            .join(broadcast(self.suffixes), "suffix", "left")
            # explode() stops the optimizer from inlining a feature into every tree split that uses it.
            .select("row", explode(array(feature_struct)).alias("features"))
        )


def _suffix(url: Column) -> Column:
    return substring_index(url_host(url), ".", -1)


def _entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    entropy = aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term)
    return when(text != "", entropy).otherwise(0.0)


def _trees_to_sql(
    spark: SparkSession, model: GBTClassificationModel, feature_names: list[str]
) -> str:
    """Compile the trees to a SQL log-odds expression, using the node table that Spark ML saves."""
    path = make_scratch_path(spark, "url-trees")
    model.save(path)
    node_rows = spark.read.parquet(f"{path}/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.prediction!r}D"
        threshold = node.split.leftCategoriesOrThreshold[0]
        children_sql = f"{node_to_sql(tree_id, node.leftChild)}, {node_to_sql(tree_id, node.rightChild)}"
        return f"if({feature_names[node.split.featureIndex]} <= {threshold!r}D, {children_sql})"

    tree_weights = enumerate(model.treeWeights)
    return " + ".join(
        f"{2 * weight!r}D * {node_to_sql(tree_id, 0)}"
        for tree_id, weight in tree_weights
    )
