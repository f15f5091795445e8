"""Tests for rule-based and model-based URL filtering. All URLs are synthetic."""

import math
import random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import col

from entreposto.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, classify_urls
from entreposto.llm.url_model import UrlModel, lexical_features
from tests.llm.corpus import assert_native_plan, with_conflicting_columns
from tests.support import create_df, sort_rows, rows

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "WWW.example.com", "/en/"),
    (ALLOW, "b.test", "/x"),
    (BLOCK, "test", "/xyz"),
    (BLOCK, None, "/"),
]


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        name = "".join(rng.choices("aeinorst", k=rng.randrange(4, 12)))
        token = f"{rng.getrandbits(48):x}"
        blocked_urls = [
            f"http://{name}.top/{name}",
            f"http://{name}.org/?a={token}&b=1&c={token}",
        ]
        allowed_urls = [
            f"https://{name}.org/{name}/{name}",
            f"http://{name}.net/{name}?page=2",
        ]
        is_blocked = rng.random() < 0.3
        yield rng.choice(blocked_urls if is_blocked else allowed_urls), is_blocked


def test_lexical_features(spark):
    urls = create_df(
        spark, "url string", [("http://A-1.b.org/x//22?p=1&q#f&g",), ("aabc",), (None,)]
    )
    empty, short, full = rows(urls.select(*lexical_features(col("url")).values()))
    assert empty == (0,) * 9
    assert short == (4, 0, 0, 0, 0, 0, 1.5, 0, 0)
    assert full[:6] + full[7:] == (32, 9, 3, 1, 2, 4 / 32, 2, 3)


def test_model_generalises_and_matches_spark_ml_scores(spark, monkeypatch):
    spark_ml_scores = []
    original_fit = GBTClassifier.fit

    def fit_and_score(classifier, examples):
        gbt_model = original_fit(classifier, examples)
        spark_ml_scores.extend(
            row.probability[1] for row in gbt_model.transform(examples).collect()
        )
        return gbt_model

    monkeypatch.setattr(GBTClassifier, "fit", fit_and_score)
    train_df = create_df(
        spark, LABELLED_URL_SCHEMA, set(generate_labelled_urls(1, 600))
    )
    model = UrlModel.fit(
        train_df.union(
            create_df(spark, LABELLED_URL_SCHEMA, [(None, True), ("x", None)])
        )
    )

    scores = sorted(score for (score,) in rows(model.with_score(train_df), "score"))
    assert scores == pytest.approx(sorted(spark_ml_scores))
    held_out = dict(enumerate(generate_labelled_urls(2, 400)))
    pages = create_df(
        spark,
        "page_id bigint, url string",
        [(page_id, held_out[page_id][0]) for page_id in held_out],
    )
    classified_df = classify_urls(pages, create_df(spark, RULES_SCHEMA, []), model)
    predictions = dict(rows(classified_df, "page_id", "verdict"))
    correct = [
        (predictions[page_id] == BLOCK) == is_blocked
        for page_id, (_, is_blocked) in held_out.items()
    ]
    assert sum(correct) >= 0.98 * len(held_out)
    assert_native_plan(
        classify_urls(pages, create_df(spark, RULES_SCHEMA, RULES), model)
    )


@pytest.mark.parametrize(("labels", "otherwise"), [([], ALLOW), ([("u", True)], BLOCK)])
def test_applies_longest_matching_rule_to_edge_case_rows(spark, labels, otherwise):
    long_host = "a." * 50_000 + "example.com"
    cases = [
        (
            1,
            "HTTP://My.EXAMPLE.com/en/A?x",
            "my.example.com",
            "/en/A",
            "example.com/en/",
            BLOCK,
        ),
        (
            2,
            "x://www.example.com/en/#y",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        (3, "http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        (3, "http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        (4, "http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        (5, "http://example.com?u=http://b.com/", "example.com", "", None, otherwise),
        (6, "http://b.test/xyz", "b.test", "/xyz", "test/xyz", BLOCK),
        (7, "example.com/en/", "", "", None, otherwise),
        (8, f"http://{long_host}/en/", long_host, "/en/", "example.com/en/", BLOCK),
        (9, "", "", "", None, otherwise),
        (None, None, "", "", None, otherwise),
    ]
    pages = create_df(spark, "page_id bigint, url string", [case[:2] for case in cases])
    pages = with_conflicting_columns(pages, "host", "rule", "score", "row", "length")
    rules = create_df(spark, RULES_SCHEMA, RULES)
    model = UrlModel.fit(create_df(spark, LABELLED_URL_SCHEMA, labels))

    actual = rows(classify_urls(pages, rules, model))

    assert [row[:-1] for row in actual] == sort_rows(
        (case[0], *case[2:]) for case in cases
    )
    assert all(math.isfinite(row[-1]) for row in actual)
    assert classify_urls(pages.limit(0), rules, model).count() == 0
