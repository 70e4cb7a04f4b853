"""Approximate aggregates from fixed-size sketches, for tables too large to sort or deduplicate."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_date,
    when,
)

from eventdock.functions.measures import event_date, latency
from eventdock.functions.times import utc_date

PERCENTILES = (50, 95, 99)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# HyperLogLog with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14

HEAVY_USER_MIN_SHARE = 0.01


def estimate_latency_percentiles(events: DataFrame) -> DataFrame:
    """Estimate median and tail latency per ingest date, plus an ``all`` rollup row."""
    quantiles = [percent / 100 for percent in PERCENTILES]
    estimates = percentile_approx("latency", quantiles, PERCENTILE_ACCURACY)
    return (
        events.select(utc_date("ingest_time").alias("day"), latency().alias("latency"))
        .rollup("day")
        .agg(count("*").alias("n_rows"), estimates.alias("estimates"))
        .select(
            coalesce(col("day").cast("string"), lit("all")).alias("load_day"),
            "n_rows",
            *(
                col("estimates")[i].alias(f"p{p}_sec")
                for i, p in enumerate(PERCENTILES)
            ),
        )
    )


def write_user_sketches(events: DataFrame, path: str) -> None:
    """Write an HLL sketch of users per event date. Later loads can append to the same path."""
    sketches = events.groupBy(event_date()).agg(
        count("*").alias("n_events"),
        hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
    )
    sketches.write.mode("append").parquet(path)


def active_users(spark: SparkSession, path: str) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative active users from the stored sketches alone."""

    def estimate_rolling_users(start: int) -> Column:
        window = Window.orderBy(unix_date("event_date")).rangeBetween(
            start, Window.currentRow
        )
        return hll_sketch_estimate(hll_union_agg("users").over(window))

    return (
        spark.read.schema("event_date date, n_events bigint, users binary")
        .parquet(path)
        .groupBy("event_date")
        .agg(F.sum("n_events").alias("n_events"), hll_union_agg("users").alias("users"))
        .select(
            "event_date",
            "n_events",
            hll_sketch_estimate("users").alias("users_day"),
            estimate_rolling_users(-6).alias("users_7d"),
            estimate_rolling_users(Window.unboundedPreceding).alias("users_to_date"),
        )
    )


def find_heavy_users(
    feed: DataFrame, min_share: float = HEAVY_USER_MIN_SHARE
) -> DataFrame:
    """Find users with at least ``min_share`` of rows, using ``2 / min_share`` counters per task.

    The first pass builds a frequent-items summary with no false negatives. The second computes
    exact counts for those candidates only.
    """
    user_id = col("user_id")
    users = feed.select(user_id).filter(user_id.isNotNull())
    (candidates,) = users.freqItems(["user_id"], min_share / 2).first()
    return (
        users.groupBy(when(user_id.isin(candidates), user_id).alias("user_id"))
        .agg(count("*").alias("est_rows"))
        .withColumn("total_rows", F.sum("est_rows").over(Window.partitionBy()))
        .filter(
            user_id.isNotNull() & (col("est_rows") / col("total_rows") >= min_share)
        )
    )
