"""Streaming jobs. Each replays its dataset as a stream and returns the resulting table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from eventdock.functions.measures import is_purchase, is_view
from eventdock.operators.acceptance import get_valid_deliveries
from eventdock.plans.feed import ACCEPT_EVENTS_SQL, LABELLED_SQL
from eventdock.plans.journeys import VISIT_NUMBERS_SQL
from eventdock.plans.upkeep import SALES_SQL
from eventdock.reports.lateness import audit_dedup_output
from eventdock.sources import datasets
from eventdock.streaming.abandonment import AbandonedVisits
from eventdock.streaming.conversions import PAIRING_FIELDS, join_views_to_purchases
from eventdock.streaming.dedup import drop_repeats_within
from eventdock.streaming.queries import TRIGGER_NO_DELAY, Running, write_parquet
from eventdock.streaming.replay import Replay, compute_wave_boundaries, replay_rows
from eventdock.streaming.summaries import ErrorAlerts, UserTotals, WindowSales
from eventdock.workspace import new_run_folder

# State is evicted two micro-batches after the rows that expire it arrive, so a replay with
# too few waves would never evict any.
MIN_WATERMARK_WAVES = 10


def stream_dedup_within_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed with bounded state and count how often each event was written."""
    run_dir = new_run_folder(spark, "dedup")
    feed = datasets.raw_events(spark, data_dir)
    replay = replay_rows(
        feed,
        f"{run_dir}/feed",
        cuts=compute_wave_boundaries(feed, min_waves=MIN_WATERMARK_WAVES),
    )
    deduplicated = _run_append_stream(
        replay, lambda df: drop_repeats_within(get_valid_deliveries(df)), run_dir
    )
    return audit_dedup_output(get_valid_deliveries(feed), deduplicated)


def stream_window_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per category in 10-minute windows that slide every 5 minutes.

    Late events update the windows they belong to.
    """
    run_dir = new_run_folder(spark, "window_sales")
    replay = replay_rows(datasets.raw_events(spark, data_dir), f"{run_dir}/feed")
    sales = WindowSales(spark, f"{run_dir}/sales")
    replay.play(
        lambda feed: sales.follow(feed, f"{run_dir}/checkpoint", TRIGGER_NO_DELAY)
    )
    return sales.read()


STREAM_WINDOW_REVENUE_SQL = f"""
SELECT to_timestamp(floor(epoch(event_time) / 300) * 300 - back) AS window_start, category,
       {SALES_SQL}
FROM (SELECT *, unnest([0, 300]) AS back FROM ({ACCEPT_EVENTS_SQL})) GROUP BY ALL
"""


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the 10-minute windows in which a producer's rejection rate is at least 12.5%."""
    run_dir = new_run_folder(spark, "alerts")
    replay = replay_rows(datasets.raw_events(spark, data_dir), f"{run_dir}/feed")
    alerts = ErrorAlerts(spark, f"{run_dir}/alerts")
    replay.play(
        lambda feed: alerts.follow(feed, f"{run_dir}/checkpoint", TRIGGER_NO_DELAY)
    )
    return alerts.read()


STREAM_ERROR_ALERTS_SQL = f"""
SELECT split_part(file_name, '/', 1) AS folder,
       to_timestamp(floor(epoch(landed_at) / 600) * 600) AS window_start,
       count(*) AS n_rows, count(dq_error) AS rejected, rejected / n_rows AS error_rate
FROM ({LABELLED_SQL}) GROUP BY 1, 2 HAVING n_rows >= 10 AND 8 * rejected >= n_rows
"""


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert running totals from the stream of stored events and return one row per user."""
    run_dir = new_run_folder(spark, "user_totals")
    replay = _replay_stored_events(spark, data_dir, run_dir, UserTotals.FIELDS)
    user_totals = UserTotals(spark, f"{run_dir}/users")
    replay.play(
        lambda events: user_totals.follow(
            events, f"{run_dir}/checkpoint", TRIGGER_NO_DELAY
        )
    )
    return user_totals.current()


STREAM_USER_TOTALS_SQL = f"""
SELECT user_id, {SALES_SQL}, min(event_time) AS first_seen, max(event_time) AS last_seen,
       last(product_id ORDER BY event_time, event_id) AS last_product_id
FROM stored_events GROUP BY ALL
"""


def stream_view_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match views to purchases in the following 30 minutes using a stream-stream join."""
    run_dir = new_run_folder(spark, "conversions")
    replay = _replay_stored_events(
        spark, data_dir, run_dir, ["event_type", *PAIRING_FIELDS]
    )

    def find_conversions(events: DataFrame) -> DataFrame:
        return join_views_to_purchases(
            events.filter(is_view()), events.filter(is_purchase())
        )

    return _run_append_stream(replay, find_conversions, run_dir)


STREAM_VIEW_PURCHASE_PAIRS_SQL = """
SELECT v.event_id AS view_id, p.event_id AS purchase_id, user_id, product_id,
       (epoch_us(p.event_time) - epoch_us(v.event_time)) / 1e6 AS gap_sec
FROM stored_events v JOIN stored_events p USING (user_id, session_id, product_id)
WHERE v.event_type = 'view' AND p.event_type = 'purchase' AND session_id != 'unknown'
  AND gap_sec BETWEEN 0 AND 1800
"""


def stream_abandoned_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect visits that timed out without a purchase in the stream of stored events."""
    run_dir = new_run_folder(spark, "abandonment")
    replay = _replay_stored_events(spark, data_dir, run_dir, AbandonedVisits.FIELDS)
    tracker = AbandonedVisits(spark, f"{run_dir}/visits")
    replay.play(
        lambda events: tracker.follow(events, f"{run_dir}/checkpoint", TRIGGER_NO_DELAY)
    )
    return tracker.read()


STREAM_ABANDONED_VISITS_SQL = f"""
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS n_events,
       max(price) AS max_price
FROM ({VISIT_NUMBERS_SQL}) GROUP BY user_id, visit
HAVING NOT bool_or(event_type = 'purchase')
   AND visit_end < (SELECT max(event_time) - INTERVAL 30 MINUTE FROM stored_events)
"""


def _replay_stored_events(
    spark: SparkSession, data_dir: str, run_dir: str, fields: Sequence[str]
) -> Replay:
    events = datasets.stored_events(spark, data_dir).select(*fields, "ingest_time")
    return replay_rows(events, f"{run_dir}/feed", arrival="ingest_time")


def _run_append_stream(
    replay: Replay, transform: Callable[[DataFrame], DataFrame], run_dir: str
) -> DataFrame:
    def start_query(stream: DataFrame) -> Running:
        query = write_parquet(
            transform(stream),
            f"{run_dir}/output",
            f"{run_dir}/checkpoint",
            TRIGGER_NO_DELAY,
        )
        return Running(stream.sparkSession, output=query)

    replay.play(start_query)
    output = transform(replay.stream())
    return output.sparkSession.read.schema(output.schema.toDDL()).parquet(
        f"{run_dir}/output"
    )
