"""Loader health reports. ``lines`` is a DataFrame of ``log_name``, ``line_no`` and ``line``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnotnull,
    lit,
    min_by,
    regr_slope,
    sqrt,
    struct,
    try_divide,
    when,
)

from eventdock.functions.measures import batch_latency, latency_aggregates
from eventdock.functions.times import (
    DAY,
    MINUTE,
    time_bucket_index,
    slot_start,
    utc_date,
)
from eventdock.operators.combining import merge_summaries
from eventdock.operators.ordered import (
    Ordering,
    min_of,
    numbered,
    sum_of,
    with_previous,
    with_running,
)
from eventdock.operators.skew import with_group_totals
from eventdock.schema import TRIGGER_SECONDS
from eventdock.sources.metrics_log import entries, parse_lines
from eventdock.workspace import truncate_lineage

# Line numbers are unique per log, so this caps the lines in a window partition for any log size.
LINES_PER_BLOCK = 10_000


def summarize_batch_health(
    lines: DataFrame, trigger_seconds: float = TRIGGER_SECONDS
) -> DataFrame:
    """Return min/max batch size, duration and throughput, and trigger overruns, per loader."""
    return (
        parse_lines(lines)
        .groupBy("log_name")
        .agg(
            count_if("is_entry").alias("batches"),
            count_if(~col("is_entry")).alias("damaged_lines"),
            *_min_max_exprs("n_rows", "rows"),
            *_min_max_exprs("batch_time_sec", "time_sec"),
            *_min_max_exprs("rows_per_sec", "rate"),
            count_if(col("batch_time_sec") >= trigger_seconds).alias("overruns"),
        )
    )


def reconcile_row_counts(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row comparing stored and logged row counts. ``diff`` is 0 when they match."""
    total_latency = F.sum(col("n_rows") * col("avg_event_latency_sec"))
    rows_with_latency = F.sum(when(isnotnull("avg_event_latency_sec"), col("n_rows")))
    log_totals = entries(lines).agg(
        count("*").alias("batches"),
        coalesce(F.sum("n_rows"), lit(0)).alias("logged_rows"),
        try_divide(total_latency, rows_with_latency).alias("avg_event_latency_sec"),
    )
    return merge_summaries(
        [], log_totals, events.agg(count("*").alias("stored_rows"))
    ).select(
        "batches",
        "logged_rows",
        "stored_rows",
        "avg_event_latency_sec",
        (col("stored_rows") - col("logged_rows")).alias("diff"),
    )


def reconcile_by_date(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare stored and logged row counts per day, including the cumulative difference."""
    stored = _aggregate_by_day(events, "ingest_time", count("*").alias("stored_rows"))
    logged = _aggregate_by_day(
        entries(lines), "logged_at", F.sum("n_rows").alias("logged_rows")
    )
    return (
        merge_summaries(["day"], stored, logged)
        .fillna(0)
        .withColumn("diff", col("stored_rows") - col("logged_rows"))
        .withColumn("running_diff", F.sum("diff").over(Window.orderBy("day")))
        .withColumnRenamed("day", "load_date")
    )


def summarize_daily_performance(
    events: DataFrame, rejected: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return daily error rate, active throughput, latency, and min/max batch size and duration."""
    stored_stats = _aggregate_by_day(
        events,
        "ingest_time",
        count("*").alias("stored_rows"),
        count_distinct(time_bucket_index("ingest_time", MINUTE)).alias("busy_minutes"),
        *latency_aggregates(),
    )
    rejected_stats = _aggregate_by_day(
        rejected, "ingest_time", count("*").alias("rejected_rows")
    )
    batch_aggs = [
        *_min_max_exprs("n_rows", "batch_rows"),
        *_min_max_exprs("batch_time_sec", "batch_sec"),
    ]
    batch_stats = _aggregate_by_day(entries(lines), "logged_at", *batch_aggs)
    total_rows = col("stored_rows") + col("rejected_rows")
    return (
        merge_summaries(["day"], stored_stats, rejected_stats, batch_stats)
        .fillna(0, ["stored_rows", "rejected_rows"])
        .select(
            col("day").alias("report_date"),
            "stored_rows",
            "rejected_rows",
            try_divide("rejected_rows", total_rows).alias("error_rate"),
            try_divide("stored_rows", MINUTE * col("busy_minutes")).alias(
                "rows_per_sec"
            ),
            "avg_latency_sec",
            "max_latency_sec",
            *batch_stats.drop("day").columns,
        )
    )


def simulate_trigger_batches(
    events: DataFrame, trigger_seconds: int = TRIGGER_SECONDS
) -> DataFrame:
    """Return the row count and mean latency of each non-empty batch a trigger would produce."""
    batches = events.groupBy(
        slot_start("ingest_time", trigger_seconds).alias("slot_start")
    ).agg(
        count("*").alias("n_rows"), avg(batch_latency()).alias("avg_event_latency_sec")
    )
    ordering = Ordering([], ["slot_start"], time_bucket_index("slot_start", DAY))
    return numbered(truncate_lineage(batches), ordering, "slot_no").select(
        "slot_start",
        (col("slot_no") - 1).alias("batch_id"),
        "n_rows",
        "avg_event_latency_sec",
    )


def find_backlog_periods(
    lines: DataFrame,
    trigger_seconds: int = TRIGGER_SECONDS,
    block_lines: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Find the periods in which a loader lagged behind its trigger, with their peak backlog.

    The backlog follows the recurrence ``max(0, previous + overrun)``. This equals the running sum
    of overruns minus its running minimum, and the line where that minimum occurs identifies the
    period. Both are running aggregates, so no sequential pass is needed.
    """
    overrun = (floor(col("batch_time_sec") * 1000) - trigger_seconds * 1000).alias(
        "overrun"
    )
    batches = truncate_lineage(
        entries(lines).select("log_name", "line_no", "n_rows", overrun)
    )

    ordering = _build_line_ordering(block_lines)
    drift = col("drift")
    min_candidate = when(
        drift <= 0, struct(drift, (-col("line_no")).alias("latest_first"))
    )
    periods = (
        batches.transform(with_running, ordering, drift=sum_of("overrun"))
        .transform(with_running, ordering, lowest=min_of(min_candidate))
        .withColumn("backlog", drift - coalesce("lowest.drift", lit(0)))
        .filter(col("backlog") > 0)
        .groupBy("log_name", "lowest")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            count("*").alias("batches"),
            F.sum("n_rows").alias("n_rows"),
            F.max("backlog").alias("peak_backlog_ms"),
        )
    )
    last_batches = batches.groupBy("log_name").agg(
        F.max("line_no").alias("last_line_no"), lit(False).alias("caught_up")
    )
    return (
        periods.join(last_batches, ["log_name", "last_line_no"], "left")
        .select(*periods.drop("lowest").columns, "caught_up")
        .fillna({"caught_up": True})
    )


def summarize_loader_runs(
    lines: DataFrame, block_lines: int = LINES_PER_BLOCK
) -> DataFrame:
    """Summarize loader runs between checkpoint resets. A batch logged twice in a row is a replay."""
    ordering = _build_line_ordering(block_lines)
    batch_id = col("batch_id")
    previous_id = col("previous.batch_id")
    is_run_start = previous_id.isNull() | (batch_id < previous_id)
    is_replay = batch_id.eqNullSafe(previous_id)
    return (
        truncate_lineage(entries(lines).drop("rows_per_sec", "avg_event_latency_sec"))
        .transform(with_previous, ordering, "batch_id")
        .transform(with_running, ordering, run_no=sum_of(is_run_start.cast("int")))
        .groupBy("log_name", "run_no")
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            count_if(~is_replay).alias("batches"),
            count_if(is_replay).alias("replays"),
            F.sum(when(~is_replay, col("n_rows"))).alias("n_rows"),
            min_by("batch_time_sec", "line_no").alias("first_batch_sec"),
        )
    )


def fit_batch_time_model(
    lines: DataFrame, trigger_seconds: float = TRIGGER_SECONDS
) -> DataFrame:
    """Regress batch duration on batch size per loader, and estimate row capacity per trigger."""
    size = col("n_rows")
    duration = col("batch_time_sec")
    batches = truncate_lineage(
        entries(lines).select("log_name", "line_no", size, duration)
    )

    can_fit = (count("*") >= 3) & (F.min(size) < F.max(size))
    # Floating-point error would give a constant duration a tiny slope, and thus a huge capacity.
    is_constant = F.min(duration) == F.max(duration)
    slope = when(can_fit & is_constant, 0.0).when(can_fit, regr_slope(duration, size))
    intercept = avg(duration) - slope * avg(size)
    fitted = with_group_totals(
        batches, ["log_name"], "line_no", slope=slope, intercept=intercept
    )

    residual = duration - col("intercept") - col("slope") * size
    sec_per_row = col("sec_per_row")
    available_sec = trigger_seconds - col("fixed_sec")
    return (
        fitted.groupBy("log_name")
        .agg(
            count("*").alias("batches"),
            F.max("intercept").alias("fixed_sec"),
            F.max("slope").alias("sec_per_row"),
            sqrt(avg(residual * residual)).alias("rmse_sec"),
        )
        .withColumn("capacity_rows", when(sec_per_row > 0, available_sec / sec_per_row))
    )


def _build_line_ordering(block_lines: int) -> Ordering:
    return Ordering(["log_name"], ["line_no"], floor(col("line_no") / block_lines))


def _aggregate_by_day(
    df: DataFrame, timestamp_col: str, *agg_exprs: Column
) -> DataFrame:
    return df.groupBy(utc_date(timestamp_col).alias("day")).agg(*agg_exprs)


def _min_max_exprs(column: str, suffix: str) -> list[Column]:
    return [F.min(column).alias(f"min_{suffix}"), F.max(column).alias(f"max_{suffix}")]
