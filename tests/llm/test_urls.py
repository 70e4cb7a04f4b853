"""Tests for URL classification. All URLs in this file are synthetic."""

import random

import pyarrow as pa
import pytest
from eventdock.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_classifier,
)
from tests.compare import collect_rows
from tests.llm.corpus import make_random_text, table

EXPECTED_URL_PARTS = {
    "HTTP://WWW.Example.ORG/es/Á?q=/x": ("www.example.org", "/es/Á", "example.org/es/"),
    "http://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1"),
    "http://example.org/EN/1": ("example.org", "/EN/1", "org/"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
    "http://org/": ("org", "/", "org/"),
    "http://example.org?to=http://a.com/de/": ("example.org", "", None),
    "http://a.example.com:80/de/": ("a.example.com:80", "/de/", None),
    "x/y://É.com/de/\nz": ("É.com", "/de/\nz", "com/de/"),
    "http://example.net/" + "😀a" * 20_000: ("example.net", "/" + "😀a" * 20_000, None),
    "example.org/es/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def make_pages_df(spark, urls, **extra_columns):
    columns = {"url": urls, **extra_columns}
    return table(
        spark,
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    )


def make_labelled_urls(spark, seed):
    """Generate random labelled URLs, each with one predictive keyword in its host or path."""
    rng, urls = random.Random(seed), []
    keywords = {
        BLOCK: ["casino", "pills", "tracker"],
        ALLOW: ["library", "news", "school"],
    }
    labels = rng.choices([ALLOW, BLOCK], k=300)
    for label in labels:
        url_parts = make_random_text(rng.random(), 2).split()
        url_parts[rng.randrange(2)] += rng.choice(keywords[label])
        urls.append(f"https://{url_parts[0]}.example.net/{url_parts[1]}")
    return make_pages_df(spark, urls, verdict=labels, truth=labels).coalesce(1)


@pytest.fixture(scope="module")
def classifier(spark):
    return train_url_classifier(make_labelled_urls(spark, 0))


def test_first_rule_takes_precedence_when_lengths_are_equal(spark, classifier):
    rules = [UrlRule(BLOCK, "org", "/ab"), UrlRule(ALLOW, "a.org", "/")]
    assert (
        classify_urls(make_pages_df(spark, ["http://a.org/ab"]), classifier, rules)
        .first()
        .rule
        == "org/ab"
    )


def test_classifies_held_out_urls_accurately(spark, classifier):
    held_out_df = make_labelled_urls(spark, 1)
    (accuracy,) = (
        classify_urls(held_out_df, classifier)
        .selectExpr("avg(int(verdict = truth))")
        .first()
    )
    assert accuracy >= 0.95


@pytest.mark.parametrize(
    "labels, verdict", [([None, "maybe"], ALLOW), ([BLOCK, None], BLOCK)]
)
def test_training_set_with_fewer_than_two_classes(spark, labels, verdict):
    classifier = train_url_classifier(
        make_pages_df(spark, [None, "http://example.org/"], verdict=labels)
    )
    predictions_df = classify_urls(
        make_pages_df(spark, ["http://example.net/"]), classifier
    )
    assert collect_rows(predictions_df.select("verdict")) == [(verdict,)]
