import math
import uuid
from collections import Counter
from datetime import timedelta
from statistics import mean

import pytest
from eventdock.operators.synthesis import CatalogSampler, Traffic, generate_events
from eventdock.plans.publishing import (
    FIRST_EVENT,
    delay_events,
    synthesize_landing_files,
)
from tests.compare import collect_records
from tests.rows import NOON, make_df, read_dataset


def assert_proportion(observed_count, n, probability):
    assert abs(observed_count - n * probability) <= 5 * math.sqrt(
        n * probability * (1 - probability)
    )


def assert_uniform(values, low, high):
    assert all(low <= value <= high for value in values)
    stddev = math.sqrt(((high - low + 1) ** 2 - 1) / 12)
    assert not values or abs(mean(values) - (low + high) / 2) <= 5 * stddev / math.sqrt(
        len(values)
    )


def test_generated_events_are_valid_and_match_expected_distributions(spark, data_dir):
    events = collect_records(synthesize_landing_files(spark, data_dir))
    events.sort(key=lambda event: event["event_time"])
    n_rows = len(read_dataset(data_dir, "raw_events"))
    expected_times = [
        FIRST_EVENT + timedelta(milliseconds=50 * n) for n in range(n_rows)
    ]
    assert [row["event_time"] for row in events] == expected_times

    ids = {row[name] for row in events for name in ("event_id", "session_id")}
    assert len(ids) == 2 * n_rows
    assert all(
        str(uuid.UUID(text)) == text and uuid.UUID(text).version == 4 for text in ids
    )

    catalog = {row["product_id"]: row for row in read_dataset(data_dir, "products")}
    assert all(catalog[row["product_id"]].items() <= row.items() for row in events)
    product_counts = Counter(row["product_id"] for row in events)
    for product in catalog:
        assert_proportion(product_counts[product], n_rows, 1 / len(catalog))
    assert_uniform([row["user_id"] for row in events], 1, 5000)

    views = [row for row in events if row["event_type"] == "view"]
    purchases = [row for row in events if row["event_type"] == "purchase"]
    assert len(views) + len(purchases) == n_rows
    assert_proportion(len(views), n_rows, 0.8)
    assert all((row["quantity"], row["total_amount"]) == (1, 0) for row in views)
    assert all(
        row["total_amount"] == row["price"] * row["quantity"] for row in purchases
    )
    for quantity, probability in {1: 0.6, 2: 0.2, 3: 0.2}.items():
        assert_proportion(
            sum(row["quantity"] == quantity for row in purchases),
            len(purchases),
            probability,
        )


def test_empty_catalog_raises_value_error(spark):
    with pytest.raises(ValueError, match="empty catalog"):
        generate_events(
            spark.range(1),
            CatalogSampler(make_df(spark, "products", [])),
            Traffic(NOON),
        )


def test_five_percent_of_events_are_delayed(spark, data_dir):
    rows = collect_records(delay_events(spark, data_dir))
    stored_events = read_dataset(data_dir, "stored_events")
    original_times = sorted(
        (row["event_id"], row["event_time"]) for row in stored_events
    )
    assert [(row["event_id"], row["original_time"]) for row in rows] == original_times
    for row in rows:
        assert row["original_time"] - row["event_time"] == timedelta(
            seconds=row["delay_sec"]
        )
    delays = [row["delay_sec"] for row in rows if row["delay_sec"]]
    assert_proportion(len(delays), len(rows), 0.05)
    assert_uniform(delays, 60, 1259)
