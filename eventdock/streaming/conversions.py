"""Stream-stream join of views and purchases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, pmod

from eventdock.functions.measures import has_session
from eventdock.functions.times import seconds_between, time_bucket_index
from eventdock.schema import CONVERSION_SECONDS

PAIRING_FIELDS = ("event_id", "event_time", "user_id", "session_id", "product_id")
VIEW_SALT_BUCKETS = 4

_JOIN_KEYS = ["user_id", "session_id", "product_id", "slot", "share"]


def join_views_to_purchases(
    views: DataFrame,
    purchases: DataFrame,
    watermark_delay: str | None = None,
    salt_buckets: int = VIEW_SALT_BUCKETS,
) -> DataFrame:
    """Join each view to purchases with the same product, session and user in the next 30 minutes.

    Either side may arrive first. With ``watermark_delay``, rows are evicted from the join state
    once the watermark rules out a match. Without it, state is unbounded and no match is lost.

    Hot keys are not known in advance, so every key is bucketed by half hour and its views are
    salted across ``salt_buckets``, which must stay the same for the life of a checkpoint. The join
    state holds each view once, and each purchase twice per salt bucket.
    """
    time_bucket = time_bucket_index("event_time", CONVERSION_SECONDS)
    view_salt = array(pmod(F.hash("event_id"), lit(salt_buckets)))
    all_salts = lit(list(range(salt_buckets)))
    views = _prepare_join_side(
        views, "view", array(time_bucket), view_salt, watermark_delay
    )
    purchases = _prepare_join_side(
        purchases,
        "purchase",
        array(time_bucket, time_bucket - 1),
        all_salts,
        watermark_delay,
    )
    window_end = col("view_time") + expr(f"INTERVAL {CONVERSION_SECONDS} SECONDS")
    join_conditions = [
        *(col(f"view_{key}") == col(f"purchase_{key}") for key in _JOIN_KEYS),
        col("purchase_time").between(col("view_time"), window_end),
    ]
    return views.join(purchases, join_conditions).select(
        "view_id",
        "purchase_id",
        col("view_user_id").alias("user_id"),
        col("view_product_id").alias("product_id"),
        seconds_between("view_time", "purchase_time").alias("gap_sec"),
    )


def _prepare_join_side(
    events: DataFrame,
    prefix: str,
    time_buckets: Column,
    salts: Column,
    watermark_delay: str | None,
) -> DataFrame:
    if watermark_delay:
        events = events.withWatermark("event_time", watermark_delay)
    return (
        events.filter(has_session())
        .withColumn("slot", explode(time_buckets))
        .withColumn("share", explode(salts))
        .select(
            col("event_id").alias(f"{prefix}_id"),
            col("event_time").alias(f"{prefix}_time"),
            *(col(key).alias(f"{prefix}_{key}") for key in _JOIN_KEYS),
        )
    )
