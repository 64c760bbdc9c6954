"""Tests for rule-based URL filtering with a tree model fallback. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import physical_plan, records, table, collect_sorted_tuples
from tickloom.llm import url_filter
from tickloom.llm.queries import URL_RULES


def _make_pages(spark, urls):
    rows = [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)]
    return table(spark, "page_id bigint, url string", rows)


def _make_labelled_urls(spark, rows):
    return table(
        spark,
        "url string, blocked boolean",
        [dict(url=url, blocked=blocked) for url, blocked in rows],
    )


def _generate_labelled_url(rng: random.Random) -> tuple[str, bool]:
    """Return a (url, blocked) pair. Blocked URLs have an anomalous host, TLD, path depth or query."""

    def random_string(alphabet: str) -> str:
        return "".join(rng.choices(alphabet, k=rng.randrange(6, 12)))

    parts = {
        "host": random_string("abcdef"),
        "top": "org",
        "path": random_string("abcdef"),
        "query": "?a=1",
    }
    anomalous_parts = {
        "host": random_string("123456"),
        "top": "xyz",
        "path": "a/b/c/d/e",
        "query": "?a&b&c&d",
    }
    blocked = rng.random() < 0.2
    parts |= rng.sample(sorted(anomalous_parts.items()), blocked)
    return "https://{host}.example.{top}/{path}{query}".format(**parts), blocked


@pytest.mark.side_by_side
def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.ORG/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://com/de/\n://org/": ("com", "/de/\n://org/", "com/de/", "block"),
        "http://telecom/de/": ("telecom", "/de/", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://u@É.com:80/de/": ("u@É.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    untrained_model = url_filter.fit_url_filter(_make_labelled_urls(spark, []))
    classified_df = url_filter.classify_urls(
        with_conflicting_columns(_make_pages(spark, cases)), untrained_model, URL_RULES
    )
    assert [row[1:5] for row in collect_sorted_tuples(classified_df)] == list(
        cases.values()
    )


@pytest.mark.side_by_side
def test_lexical_features_match_manual_calculation(spark):
    url = "http://a1-b.example.com/x/22/?p=1&q=%20#r&s"
    parts = url_filter.host_and_path(F.col("url"))
    features = url_filter.lexical_features(F.col("url"), *parts)
    (row,) = records(_make_pages(spark, [url]).withColumns(features))
    char_probabilities = [count / len(url) for count in Counter(url).values()]
    assert row["entropy"] == pytest.approx(
        -sum(p * math.log2(p) for p in char_probabilities)
    )
    assert row["digit_ratio"] == 6 / len(url)
    count_features = (
        "host_depth",
        "path_depth",
        "host_hyphens",
        "parameters",
        "escapes",
        "query_length",
    )
    assert [row[name] for name in count_features] == [3, 2, 1, 2, 1, 9]


@pytest.mark.side_by_side
def test_tree_model_fitted_on_sample_classifies_unseen_urls(spark):
    rng = random.Random(0)
    training_rows = [
        *(_generate_labelled_url(rng) for _ in range(3000)),
        (None, True),
        ("x", None),
    ]
    model = url_filter.fit_url_filter(
        _make_labelled_urls(spark, training_rows), max_examples=1000, trees=5
    )
    urls, labels = zip(*(_generate_labelled_url(rng) for _ in range(500)))
    edge_case_urls = [None, "", "http://" + "a.b" * 50_000 + "/" + "c." * 50_000]
    classified_df = url_filter.classify_urls(
        with_conflicting_columns(_make_pages(spark, [*urls, *edge_case_urls])), model
    )
    assert "Python" not in physical_plan(classified_df)
    predictions = records(classified_df, "page_id")
    assert len(predictions) == 503 and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert (
        sum(
            (row["verdict"] == "block") == label
            for row, label in zip(predictions, labels)
        )
        >= 490
    )


@pytest.mark.side_by_side
def test_single_class_model_predicts_that_class_for_every_row(spark):
    model = url_filter.fit_url_filter(_make_labelled_urls(spark, [("http://a/", True)]))
    pages_df = _make_pages(spark, ["http://b/"])
    assert (
        collect_sorted_tuples(
            url_filter.classify_urls(pages_df.union(pages_df), model), "verdict"
        )
        == [("block",)] * 2
    )


@pytest.mark.side_by_side
def test_weak_labels_require_whole_word_match_in_host(spark):
    urls = [
        "http://My-ADS.example/",
        "http://roads.example/",
        "http://example/ads",
        None,
    ]
    labelled_df = url_filter.label_by_host_words(_make_pages(spark, urls), ["ads"])
    assert collect_sorted_tuples(labelled_df.filter("blocked"), "url") == [(urls[0],)]
