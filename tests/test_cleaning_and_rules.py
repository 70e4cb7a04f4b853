"""Tests for cleaning and validation, using deliberately malformed synthetic rows."""

import re
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from eventdock.operators.acceptance import get_accepted_events
from eventdock.operators.cleaning import clean, add_ingest_time
from eventdock.operators.quality import (
    DEFAULT_RULES,
    Rule,
    label,
    rejected_rows,
    filter_valid_rows,
)
from eventdock.session import overridden
from tests.compare import collect_records, collect_rows
from tests.rows import at, make_raw_event, make_df

VIEW = {"event_type": "view"}

# Each case pairs overrides to a valid purchase with a rejection reason or expected cleaned values.
EDGE_CASES = [
    ({}, {"price": 19.99}),
    (VIEW | {"total_amount": "junk"}, {"total_amount": 0}),
    ({"event_type": " pur chase "}, {"event_type": "purchase"}),
    (
        {"price": "$1,000.00", "total_amount": "USD 2,000.00"},
        {"price": 1000, "total_amount": 2000},
    ),
    ({"quantity": None, "total_amount": "19.99"}, {"quantity": 1}),
    ({"event_time": "2025-04-01T12:00:00+02:00"}, {"event_time": at(hours=-2)}),
    (
        {"event_time": " 2025-04-01 12:00:00.0000019 "},
        {"event_time": at(microseconds=1)},
    ),
    ({"event_time": "2025-04-01"}, {"event_time": at(hours=-12)}),
    ({"price": "-19.99", "total_amount": "-39.98"}, {"price": 19.99}),
    (VIEW | {"price": "1e3"}, {"price": 13}),
    (VIEW | {"price": "19,99"}, {"price": 1999}),
    (VIEW | {"price": "99999999.994"}, {"price": 99999999.994}),
    ({"event_id": " ", "session_id": "", "category": ""}, {"event_id": " "}),
    (
        {"price": "12.50", "quantity": 1, "total_amount": "12.51"},
        {"total_amount": 12.51},
    ),
    ({"quantity": 1, "total_amount": "20.00"}, "purchase_amount_mismatch"),
    ({"quantity": None}, "purchase_amount_mismatch"),
    ({"event_id": None}, "missing_event_id"),
    ({"event_id": ""}, "missing_event_id"),
    ({"event_time": "2024-02-30T00:00:00+00:00"}, "bad_event_time"),
    ({"event_time": "2025"}, "bad_event_time"),
    ({"event_time": "2025-04-01\n"}, "bad_event_time"),
    ({"event_type": "VIEW"}, "bad_event_type"),
    ({"event_type": "view\N{NO-BREAK SPACE}"}, "bad_event_type"),
    ({"user_id": None}, "missing_user_id"),
    ({"product_id": None}, "missing_product_id"),
    ({"price": "1.2.3"}, "bad_price"),
    ({"quantity": 0}, "bad_quantity"),
    ({"total_amount": None}, "bad_total_amount"),
    ({"event_id": None, "price": "n/a", "quantity": 0}, "missing_event_id"),
    ({"event_type": None}, "null_event_type"),
    ({"session_id": None, "event_type": None}, "null_session_id"),
    ({"product_name": None}, "null_product_name"),
    ({"category": None}, "null_category"),
    (VIEW | {"price": "99999999.995"}, "price_overflow"),
    (
        {"price": "99999999", "quantity": 200, "total_amount": "19999999800"},
        "total_amount_overflow",
    ),
]


def make_raw_events(spark, *row_overrides):
    return make_df(
        spark,
        "raw_events",
        [
            make_raw_event(row_id=n, **overrides)
            for n, overrides in enumerate(row_overrides)
        ],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_cases_are_cleaned_or_rejected(spark, ansi):
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        results = collect_records(
            label(
                clean(
                    make_raw_events(spark, *(overrides for overrides, _ in EDGE_CASES))
                )
            )
        )
    for (overrides, outcome), row in zip(EDGE_CASES, results, strict=True):
        is_rejected = isinstance(outcome, str)
        expected = (
            {"dq_error": outcome} if is_rejected else outcome | {"dq_error": None}
        )
        assert {name: row[name] for name in expected} == expected, overrides


def test_negative_amounts_are_rejected_with_keep_sign(spark):
    raw_df = make_raw_events(
        spark, {"price": "-19.99"}, {"total_amount": "$-39.98"}, {"price": "19-99"}, {}
    )
    labels_df = label(clean(raw_df, keep_sign=True)).selectExpr("row_id", "dq_error")
    assert collect_rows(labels_df) == list(
        enumerate(["bad_price", "bad_total_amount", "bad_price", None])
    )


def test_keep_raw_preserves_original_values(spark):
    (row,) = collect_records(
        clean(make_raw_events(spark, {"price": "tbd", "quantity": None}), keep_raw=True)
    )
    assert (row["price"], row["raw_price"]) == (None, "tbd")
    assert (row["quantity"], row["raw_quantity"]) == (1, None)


@pytest.mark.parametrize("form", [str, expr], ids=["text", "column"])
def test_custom_rules_apply_after_default_rules(spark, form):
    rules = [*DEFAULT_RULES, Rule("guest's order", form("user_id = 0"))]
    raw_df = make_raw_events(spark, {"user_id": 0}, {"user_id": 0, "price": None}, {})
    labels_df = label(clean(raw_df), rules).selectExpr("row_id", "dq_error")
    assert collect_rows(labels_df) == [
        (0, "guest's order"),
        (1, "bad_price"),
        (2, None),
    ]


def test_prices_use_decimal_half_up_rounding(spark):
    prices = {
        "1.005": "1.01",
        "2.675": "2.68",
        "0.004": "0.00",
        "99999999.994": "99999999.99",
    }
    raw_df = make_raw_events(
        spark, *(VIEW | {"event_id": text, "price": text} for text in prices)
    )
    stored_prices = dict(
        collect_rows(get_accepted_events(raw_df).selectExpr("event_id", "price"))
    )
    assert stored_prices == {text: Decimal(rounded) for text, rounded in prices.items()}


def test_all_rows_share_the_current_ingest_time(spark):
    start_time = datetime.now(timezone.utc)
    ingest_times = {
        row["ingest_time"] for row in collect_records(add_ingest_time(spark.range(100)))
    }
    assert len(ingest_times) == 1
    assert start_time <= ingest_times.pop() <= datetime.now(timezone.utc)


ANY_TEXT = st.none() | st.text() | st.text("0123456789.-+:,eTZ ", max_size=30)
TEXT_FIELDS = ("event_id", "event_time", "event_type", "price", "total_amount")


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.dictionaries(st.sampled_from(TEXT_FIELDS), ANY_TEXT),
        min_size=25,
        max_size=60,
    )
)
def test_arbitrary_text_is_cleaned_and_each_row_is_either_valid_or_rejected(
    spark, row_overrides
):
    labelled_df = label(clean(make_raw_events(spark, *row_overrides)))
    rows = collect_records(filter_valid_rows(labelled_df)) + collect_records(
        rejected_rows(labelled_df)
    )
    assert sorted(row["row_id"] for row in rows) == list(range(len(row_overrides)))
    for row in rows:
        price_text = re.sub(
            "[^0-9.]", "", make_raw_event(**row_overrides[row["row_id"]])["price"] or ""
        )
        assert row["price"] == (
            float(price_text)
            if price_text.count(".") <= 1 and price_text.strip(".")
            else None
        )
