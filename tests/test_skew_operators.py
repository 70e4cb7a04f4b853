"""Tests that the blockwise and salted operators match standard window functions."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, spark_partition_id

from eventdock.operators import skew
from eventdock.operators.combining import merge_summaries
from eventdock.operators.ordered import (
    Ordering,
    assign_balanced_blocks,
    max_of,
    min_of,
    numbered,
    sum_of,
    with_previous,
    with_running,
)
from eventdock.session import overridden
from tests.compare import get_physical_plan, collect_rows
from tests.rows import make_df

BUCKET_EXPRESSIONS = ["floor(place / 7)", "0", "bigint(NULL)"]
HOT_KEY_ONLY_BUCKET_EXPRESSION = "if(key = 'hot', floor(place / 7), NULL)"


@pytest.fixture
def rows(spark, many_tasks):
    rng = random.Random(1)
    records = [
        {
            "key": rng.choice(["hot", "hot", f"k{rng.randrange(20)}"]),
            "place": position,
            "value": (
                rng.choice([None, rng.randrange(-9, 9)]) if abs(position) > 30 else None
            ),
        }
        for position in range(-100, 200)
    ]
    return make_df(spark, "key string, place bigint, value bigint", records)


@pytest.mark.parametrize("block", BUCKET_EXPRESSIONS)
@pytest.mark.parametrize(
    "keys, inclusive", [(["key"], True), (["key"], False), ([], False)]
)
def test_running_aggregates(rows, block, keys, inclusive):
    aggregates = {
        "sum": sum_of("value"),
        "min": min_of("value"),
        "max": max_of("value"),
    }
    frame_end = "CURRENT ROW" if inclusive else "1 PRECEDING"
    partition_clause = "PARTITION BY key" if keys else ""
    window = f"{partition_clause} ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    expected_df = rows.selectExpr(
        "*", *(f"{name}(value) OVER ({window})" for name in aggregates)
    )
    ordering = Ordering(keys, ["place"], expr(block))
    assert collect_rows(
        with_running(rows, ordering, inclusive=inclusive, **aggregates)
    ) == collect_rows(expected_df)


@pytest.mark.parametrize("block", [*BUCKET_EXPRESSIONS, HOT_KEY_ONLY_BUCKET_EXPRESSION])
def test_lag_and_row_number(rows, block):
    over_clause = "OVER (PARTITION BY key ORDER BY place)"
    expected_df = rows.selectExpr(
        "place", f"lag(value) IGNORE NULLS {over_clause}", f"row_number() {over_clause}"
    )
    ordering = Ordering(["key"], ["place"], expr(block))
    result_df = with_previous(rows, ordering, "value", where=isnotnull("value"))
    result_df = numbered(result_df, ordering, "n")
    assert collect_rows(
        result_df.select("place", "previous.value", "n")
    ) == collect_rows(expected_df)


def test_hot_key_is_split_evenly_with_identical_timestamps(spark, many_tasks):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id div 4) AS key", "0 AS time", "id"
    )
    blocked_df, ordering = assign_balanced_blocks(df, ["key"], ["time", "id"])
    block_sizes = [
        n
        for _, n in collect_rows(blocked_df.filter("key = -1").groupBy("block").count())
    ]
    assert max(block_sizes) < 2 * 10_000 / 8
    expected_df = df.selectExpr(
        "id", "row_number() OVER (PARTITION BY key ORDER BY id)"
    )
    assert collect_rows(
        numbered(blocked_df, ordering, "n").select("id", "n")
    ) == collect_rows(expected_df)


def test_group_totals(rows):
    result_df = skew.with_group_totals(
        rows, ["key"], "place", n=count("*"), low=F.min("value")
    )
    over_clause = "OVER (PARTITION BY key)"
    expected_df = rows.selectExpr(
        "*", f"count(*) {over_clause}", f"min(value) {over_clause}"
    )
    assert collect_rows(result_df) == collect_rows(expected_df)


def test_hot_key_is_detected_among_unique_keys(spark):
    df = spark.range(0, 100_000, 1, 5).selectExpr("if(id % 25 = 0, -1, id) AS key")
    hot_keys = collect_rows(df.filter(skew.has_hot_key(df, ["key"])).distinct())
    assert hot_keys == [(-1,)]


@pytest.mark.parametrize("limit, broadcast", [(2, True), (1, False)])
def test_prefilter_groups_broadcasts_only_within_row_limit(
    spark, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    df = spark.sql("SELECT explode(array('a', 'a', 'b', 'c', 'c', 'c')) AS key")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        duplicates_df = skew.prefilter_groups(df, ["key"], "key", having=count("*") > 1)
        assert ("BroadcastExchange" in get_physical_plan(duplicates_df)) == broadcast
        assert "".join(key for (key,) in collect_rows(duplicates_df)) == "aaccc"


def test_lookup_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, many_tasks
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = skew.lookup_join(df, lookup_df, ["key"], "id")
        assert collect_rows(joined_df) == collect_rows(df.join(lookup_df, "key"))
        partition_sizes = [
            n for _, n in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert max(partition_sizes) < 1.3 * sum(partition_sizes) / 8


def test_merge_summaries_keeps_keys_from_both_inputs(spark):
    left_df = spark.sql("VALUES (1, 'a'), (2, 'b') AS t(key, x)")
    right_df = spark.sql("VALUES (2, 20), (3, 30) AS t(key, y)")
    merged_df = merge_summaries(["key"], left_df, right_df)
    assert collect_rows(merged_df) == [(1, "a", None), (2, "b", 20), (3, None, 30)]
