"""Tests for URL parsing, rule precedence and model accuracy on unseen hosts."""

import pytest
from pyspark.sql.functions import col

from leadledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import table, with_conflicting_columns, words


def make_synthetic_urls(spark, seed: int):
    """Build labelled synthetic URLs. Odd IDs are blocked, with the signal in the host or path."""
    templates = (
        "{}-news.test/a",
        "{}-casino.test/a",
        "{}.test/garden/1",
        "{}.test/pills/1",
    )
    names = words(seed, 400)[::2]
    rows = [
        (id_, "https://" + templates[id_ % 4].format(name))
        for id_, name in enumerate(names)
    ]
    return table(spark, rows, "page_id", "url").withColumn(
        "blocked", col("page_id") % 2 == 1
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_df = spark.sql("VALUES (1, NULL, true), (2, 'https://a.test/', NULL)")
    return train_url_model(
        with_conflicting_columns(make_synthetic_urls(spark, 0).union(invalid_df))
    )


def test_classifies_unseen_sites_by_host_and_path(spark, model):
    classified_rows = classify_urls(make_synthetic_urls(spark, 1), model).collect()
    assert all(row.rule is None for row in classified_rows)
    assert (
        sum((row.verdict == BLOCK) == (row.page_id % 2 == 1) for row in classified_rows)
        >= 196
    )


def test_longest_matching_rule_takes_precedence(spark, model):
    rules = [
        UrlRule(ALLOW, "test"),
        UrlRule(BLOCK, "site.test", "/en/"),
        UrlRule(ALLOW, "www.site.test", "/en/"),
        UrlRule(BLOCK, "test", "/en/private/files/"),
        UrlRule(ALLOW, "tied.test"),
        UrlRule(BLOCK, "tied.test"),
    ]
    cases = [
        ("http://a-casino.test/", "test/", ALLOW),
        ("http://m.Site.test/en/1", "site.test/en/", BLOCK),
        ("http://site.test/EN/1", "test/", ALLOW),
        ("http://website.test/en/1", "test/", ALLOW),
        ("http://a.www.site.test/en/", "www.site.test/en/", ALLOW),
        ("http://www.site.test/en/private/files/1", "test/en/private/files/", BLOCK),
        ("http://tied.test/", "tied.test/", BLOCK),
        ("http://a-casino.test?x=/", None, BLOCK),
    ]
    pages_df = table(
        spark, [(id_, case[0]) for id_, case in enumerate(cases)], "page_id", "url"
    )
    classified_df = classify_urls(pages_df, model, rules).select(
        "page_id", "rule", "verdict"
    )
    assert_same_rows(
        classified_df.collect(), [(id_, *case[1:]) for id_, case in enumerate(cases)]
    )


def test_handles_edge_case_urls(spark, model):
    long_path = "/é" * 50_000
    cases = [
        ((1, None), ("", "")),
        ((2, ""), ("", "")),
        ((3, "a.test/b"), ("", "")),
        ((None, "x://Ü:1@A.test:80/B\nc?d://e#f"), ("Ü:1@a.test:80", "/B\nc")),
        ((4, "://a#/b"), ("a", "")),
        ((4, "://a#/b"), ("a", "")),
        ((5, f"file://{long_path}"), ("", long_path)),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [row for row, _ in cases], "page_id", "url")
    )
    classified_rows = classify_urls(pages_df, model).collect()
    assert_same_rows(
        [row[:3] for row in classified_rows],
        [(row[0], *url_parts) for row, url_parts in cases],
    )
    assert {row.verdict for row in classified_rows} <= {ALLOW, BLOCK}


def test_classification_accepts_empty_input_and_training_requires_both_classes(
    spark, model
):
    assert classify_urls(table(spark, [], "page_id", "url"), model).collect() == []
    for labelled_df in (
        make_synthetic_urls(spark, 0).limit(0),
        make_synthetic_urls(spark, 0).filter("blocked"),
    ):
        with pytest.raises(ValueError, match="blocked and allowed"):
            train_url_model(labelled_df)
