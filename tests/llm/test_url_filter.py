"""Tests for URL filter rules and model accuracy on unseen sites. All URLs are synthetic."""

from random import Random
from statistics import fmean

import pytest
from pyspark.sql.functions import lit

from recordflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from recordflow.sources.literals import literal_rows
from tests.comparing import assert_same_rows

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "org/"),
    UrlRule(BLOCK, "example.org/es/"),
    UrlRule(BLOCK, "example.org/en/1"),
    UrlRule(ALLOW, "test/tie"),
    UrlRule(BLOCK, "test/tie"),
]


def generate_labelled_urls(seed, count):
    rng = Random(seed)
    topics = {
        True: ["casino", "bets", "pills", "jackpot"],
        False: ["news", "garden", "library"],
    }
    for _ in range(count):
        blocked = rng.random() < 0.2
        name = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
        topic = rng.choice(topics[blocked])
        host_and_path = rng.choice(
            [f"{name}{topic}.example/page", f"{name}.example/{topic}/page"]
        )
        yield f"https://{host_and_path}{rng.randrange(1000)}", blocked


def test_applies_rules_and_handles_edge_case_urls(spark):
    cases = [
        (
            "https://M.Example.ORG/es/a?x=/#y",
            "m.example.org",
            "/es/a",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/17#top",
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?/es/", "example.org", "", None, ALLOW),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
        ("a\n://É.test/tie\nb://c", "É.test", "/tie\nb://c", "test/tie", BLOCK),
        ("x://" + "a." * 20_000 + "org/", "a." * 20_000 + "org", "/", "org/", ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        *[(None, "", "", None, ALLOW)] * 2,
    ]
    pages_df = literal_rows(spark, "url string", [case[:1] for case in cases])
    pages_df = pages_df.withColumns(
        dict.fromkeys(["row", "judged", "host", "verdict"], lit("mine"))
    )
    model = train_url_model(
        literal_rows(spark, LABELLED_URL_SCHEMA, [("http://unlabelled.example/", None)])
    )
    expected = [(url, "mine", "mine", *rest, 0.5) for url, *rest in cases]
    assert_same_rows(classify_urls(pages_df, model, RULES), expected)
    assert classify_urls(pages_df.limit(0), model, RULES).collect() == []


@pytest.mark.parametrize("most_per_class", [100, 5_000])
def test_classifies_unseen_sites_from_url_text(spark, most_per_class):
    training_df = literal_rows(
        spark, LABELLED_URL_SCHEMA, [*generate_labelled_urls(0, 1000), (None, True)]
    )
    pages_df = literal_rows(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(1, 1000))
    predictions = classify_urls(
        pages_df, train_url_model(training_df, most_per_class)
    ).collect()
    assert fmean((row.verdict == BLOCK) == row.blocked for row in predictions) >= 0.98


def test_rule_overrides_model(spark):
    model = train_url_model(
        literal_rows(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(0, 300))
    )
    pages_df = literal_rows(
        spark, "url string", [("https://casino.org/",), ("https://casino.net/",)]
    )
    classified_df = classify_urls(pages_df, model, RULES).select("rule", "verdict")
    assert_same_rows(classified_df, [("org/", ALLOW), (None, BLOCK)])
