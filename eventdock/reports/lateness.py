"""Simulate event-time watermarks. ``valid`` holds the feed's valid rows, including duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
)

from eventdock.functions.money import total
from eventdock.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    seconds_between,
    add_seconds,
    time_bucket_index,
)
from eventdock.operators.cleaning import conform
from eventdock.operators.combining import union_by_name
from eventdock.operators.ordered import Ordering, max_of, with_running
from eventdock.operators.skew import salt
from eventdock.schema import WATERMARK_MINUTES
from eventdock.workspace import truncate_lineage

CANDIDATE_DELAYS = (1, 5, 10, 20, 60, 1440)

# Consecutive rows share a salt, so a typical file has only one or two salt values.
_ROWS_PER_SALT = 4096


def with_max_event_time(
    valid: DataFrame, *columns: str, inclusive: bool = False
) -> DataFrame:
    """Add ``frontier``, the maximum event time among the rows that landed before each row.

    If ``inclusive`` is set, rows with the same landing time are included too.

    Only one aggregated row per landing time is sorted. It is replicated for each of its rows' salts
    and joined back, so the landing time of a very large file is still spread across tasks.
    """
    row_salt = salt(floor(col("row_id") / _ROWS_PER_SALT)).alias("salt")
    salted = truncate_lineage(
        valid.select(
            "row_id", "landed_at", "event_id", "event_time", *columns, row_salt
        )
    )
    landings = salted.groupBy("landed_at").agg(
        F.max("event_time").alias("newest"), collect_set("salt").alias("salts")
    )
    ordering = Ordering([], ["landed_at"], time_bucket_index("landed_at", 10 * MINUTE))
    running_max = with_running(
        landings, ordering, inclusive=inclusive, frontier=max_of("newest")
    )
    salted_lookup = running_max.select(
        "landed_at", explode("salts").alias("salt"), "frontier"
    )
    return salted.join(salted_lookup, ["landed_at", "salt"]).drop("salt")


def late_rows(valid: DataFrame, delay_minutes: int = WATERMARK_MINUTES) -> DataFrame:
    """Return the rows that arrive at or behind the watermark, with their lateness in seconds."""
    return (
        with_max_event_time(valid)
        .select(
            "row_id",
            "event_id",
            "event_time",
            _watermark_expr(delay_minutes).alias("watermark"),
        )
        .filter(col("event_time") <= col("watermark"))
        .withColumn("behind_sec", seconds_between("event_time", "watermark"))
    )


def evaluate_watermark_delays(
    valid: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Report dropped rows, fully lost events and lost revenue per watermark delay in minutes."""

    def count_late_rows(delay: int) -> Column:
        return count_if(col("event_time") <= _watermark_expr(delay)).alias(
            f"late_{delay}"
        )

    def summarize_losses(delay: int) -> Column:
        n_late = col(f"late_{delay}")
        is_lost = n_late == col("copies")
        return struct(
            lit(delay).alias("delay_minutes"),
            coalesce(F.sum(n_late), lit(0)).alias("late_rows"),
            try_divide(F.sum(n_late), F.sum("copies")).alias("late_share"),
            count_if(is_lost).alias("lost_events"),
            total(when(is_lost, col("total_amount"))).alias("lost_amount"),
        )

    first_amount = min_by("total_amount", struct("landed_at", "row_id")).alias(
        "total_amount"
    )
    return (
        with_max_event_time(valid, "total_amount")
        .groupBy("event_id")
        .agg(count("*").alias("copies"), first_amount, *map(count_late_rows, delays))
        .transform(conform)
        .agg(array(*map(summarize_losses, delays)).alias("losses"))
        .select(inline("losses"))
    )


def evaluate_dedup_ttls(
    valid: DataFrame, ttls: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the duplicates missed when deduplication state expires after each TTL in minutes.

    A missed duplicate is added back to the state, which restarts the TTL. Each event ID is
    reduced to its distinct landing times before sorting.
    """

    def summarize_misses(ttl_minutes: int) -> Column:
        def update(state: Column, landed_micros: Column) -> Column:
            is_expired = (
                landed_micros > state[0] + ttl_minutes * MINUTE * MICROS_PER_SECOND
            )
            return when(is_expired, array(landed_micros, state[1] + 1)).otherwise(state)

        misses_per_id = aggregate(
            "landings", array(col("landings")[0], lit(0)), update
        )[1]
        duplicates, missed = (
            coalesce(F.sum(n), lit(0)) for n in ("repeats", misses_per_id)
        )
        return struct(
            lit(ttl_minutes).alias("memory_minutes"),
            duplicates.alias("repeats"),
            missed.alias("missed_repeats"),
            try_divide(missed, duplicates).alias("missed_share"),
        )

    landing_times = sort_array(collect_list(unix_micros("landed_at"))).alias("landings")
    return (
        valid.groupBy("event_id", "landed_at")
        .count()
        .groupBy("event_id")
        .agg(landing_times, (F.sum("count") - 1).alias("repeats"))
        .agg(array(*map(summarize_misses, ttls)).alias("misses"))
        .select(inline("misses"))
    )


def audit_dedup_output(
    valid: DataFrame, written: DataFrame, delay_minutes: int = WATERMARK_MINUTES
) -> DataFrame:
    """Count a watermarked stream's writes per event. A ``timely`` event must have exactly one.

    An event is timely if none of its rows had fallen behind the watermark when the last one landed.
    """
    written_ids = written.select("event_id", lit(True).alias("written"))
    return (
        union_by_name(with_max_event_time(valid, inclusive=True), written_ids)
        .groupBy("event_id")
        .agg(
            count("row_id").alias("copies"),
            (F.min("event_time") > F.max(_watermark_expr(delay_minutes))).alias(
                "timely"
            ),
            count("written").alias("times_written"),
        )
    )


def _watermark_expr(delay_minutes: int) -> Column:
    return add_seconds("frontier", -delay_minutes * MINUTE)
