import random

import pytest

from tapemill.llm.url_filter import UrlRule, UrlModel, classify_urls, train_url_model
from tests.llm.corpora import collect_tuples, with_conflicting_columns

ALLOW_ALL_MODEL = UrlModel([0.0], -5.0)


def generate_labeled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs, labeled by a keyword in the host or path."""
    rng, urls = random.Random(seed), []
    for _ in range(count):
        host_prefix = "".join(rng.choices("bdfghklmnprtvaeiou", k=7))
        host_keyword = rng.choice(["casino", "library", "garden", "museum"])
        path_keyword = rng.choice(["warez", "news", "casino", "help", "about"])
        url = f"https://{host_prefix}-{host_keyword}.example/{path_keyword}/{rng.randrange(999)}"
        urls.append((url, host_keyword == "casino" or path_keyword == "warez"))
    return urls


def test_model_classifies_unseen_urls_by_host_and_path(spark):
    train_df, holdout_df = (
        spark.createDataFrame(generate_labeled_urls(seed, 500), ["url", "blocked"])
        for seed in (1, 2)
    )
    predictions = collect_tuples(
        classify_urls(holdout_df, train_url_model(train_df, max_examples=300)),
        "verdict",
        "blocked",
    )
    assert (
        sum((verdict == "block") == blocked for verdict, blocked in predictions) >= 495
    )


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        UrlRule("allow", "org", "/"),
        UrlRule("block", "a.org", "/es/"),
        UrlRule("allow", "b.net"),
        UrlRule("block", "b.net"),
    ]
    long_path = "/" + "é" * 200_000
    expected = [
        ("http://A.org/es/1?q=/x", "a.org", "/es/1", "a.org/es/", "block"),
        ("http://m.a.ORG/es/#top", "m.a.org", "/es/", "a.org/es/", "block"),
        ("http://ma.org/es/", "ma.org", "/es/", "org/", "allow"),
        ("http://a.org/ES/", "a.org", "/ES/", "org/", "allow"),
        ("http://a.org?next=http://b.net/", "a.org", "", None, "allow"),
        ("x://É.b.net", "É.b.net", "", "b.net", "block"),
        ("http://c.com" + long_path, "c.com", long_path, None, "allow"),
        ("a.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    urls_df = with_conflicting_columns(
        spark.createDataFrame([row[:1] for row in expected], "url string")
    )
    assert (
        collect_tuples(
            classify_urls(urls_df, ALLOW_ALL_MODEL, rules),
            "url",
            "host",
            "path",
            "rule",
            "verdict",
        )
        == expected
    )
    assert classify_urls(urls_df.limit(0), ALLOW_ALL_MODEL, rules).count() == 0


def test_rule_overrides_model(spark):
    urls_df = spark.createDataFrame(
        [("http://a.org/",), ("http://a.com/",)], "url string"
    )
    classified_df = classify_urls(
        urls_df, UrlModel([0.0], 5.0), [UrlRule("allow", "org")]
    )
    assert collect_tuples(classified_df, "verdict") == [("allow",), ("block",)]


@pytest.mark.parametrize(
    "examples, verdict",
    [
        ([(None, True), ("http://a.example/", None)], "allow"),
        ([("http://a.example/", False)], "allow"),
        ([("http://a.example/", True)] * 2, "block"),
    ],
)
def test_training_with_fewer_than_two_classes_returns_constant_model(
    spark, examples, verdict
):
    model = train_url_model(
        with_conflicting_columns(
            spark.createDataFrame(examples, "url string, blocked boolean")
        )
    )
    assert (
        classify_urls(
            spark.createDataFrame([("http://b.example/x",)], "url string"), model
        )
        .first()
        .verdict
        == verdict
    )
