"""Allow or block URLs by the longest matching rule, falling back to a model if none matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
)

from entreposto.llm.columns import ascii_lower, url_host, url_path
from entreposto.llm.url_model import UrlModel
from entreposto.operators.joins import lookup

ALLOW = "allow"
BLOCK = "block"
RULES_SCHEMA = "verdict string, host string, path string"

# DNS limits a name to 127 labels, so no rule can have more.
_MAX_LABELS = 127


def classify_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each page's ``url`` using ``rules`` (``verdict``, ``host``, ``path``) and ``model``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence, and block rules win ties. If no rule matches, the URL is blocked
    when its model score is at least ``threshold``.

    Returns one row per input row with ``page_id``, ``host``, ``path``, the matched ``rule`` if any,
    ``verdict`` and the model's ``score``. URL length is unlimited. A null URL, or one without
    ``://``, has an empty host and path. Rules containing nulls are ignored. Duplicate rows and null
    ids are all classified, other columns are ignored, and empty input returns an empty result.
    """
    parsed_urls = pages.select(
        "page_id", "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    host_rules = _rules_by_host(parsed_urls.select("host").distinct(), rules)
    matching_rules = F.filter(
        "rules", lambda rule: col("path").startswith(rule["path"])
    )
    model_verdict = when(col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return (
        lookup(model.with_score(parsed_urls).drop("url"), host_rules, "host")
        .withColumn("best", array_max(matching_rules))
        .select(
            "page_id",
            "host",
            "path",
            "best.rule",
            coalesce("best.verdict", model_verdict).alias("verdict"),
            "score",
        )
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host, including those of its parent domains."""
    valid_rules = rules.select(
        "verdict", ascii_lower("host").alias("domain"), "path"
    ).dropna()
    rule_text = concat("domain", "path")
    rule = struct(
        length(rule_text).alias("length"), "verdict", rule_text.alias("rule"), "path"
    )
    num_labels = least(regexp_count("host", lit(r"\.")) + 1, lit(_MAX_LABELS))
    return (
        hosts.select("host", explode(sequence(lit(1), num_labels)).alias("labels"))
        .withColumn("domain", expr("substring_index(host, '.', -labels)"))
        .transform(
            lookup, valid_rules.select("domain", rule.alias("rule")), "domain", "inner"
        )
        .groupBy("host")
        .agg(collect_set("rule").alias("rules"))
    )
