"""Parse raw text into typed values. All functions support batch and streaming DataFrames."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, when

from eventdock.functions import ColumnOrName
from eventdock.functions.logic import evaluate_once
from eventdock.functions.measures import is_view
from eventdock.functions.money import parse_money
from eventdock.functions.text import strip_whitespace
from eventdock.functions.times import timestamp_literal, parse_time
from eventdock.schema import EVENT_TYPES, MONEY_PRECISION, STORED_TYPES


def clean(
    feed: DataFrame, keep_sign: bool = False, keep_raw: bool = False
) -> DataFrame:
    """Parse timestamps and money, trim the event type, default the quantity and zero view amounts.

    No row is dropped and no value raises an error: unparseable values become null, for the quality
    rules to catch. ``keep_sign`` preserves the sign of negative amounts. ``keep_raw`` adds the
    original value of every changed field as ``raw_<field>``.
    """
    parsed = {
        "event_time": parse_time("raw_event_time"),
        "event_type": strip_whitespace("raw_event_type", usual=EVENT_TYPES),
        "price": parse_money("raw_price", keep_sign),
        "quantity": default_quantity("raw_quantity"),
        "total_amount": parse_money("raw_total_amount", keep_sign),
    }
    raw_names = {name: f"raw_{name}" for name in parsed}
    return (
        feed.withColumnsRenamed(raw_names)
        .select("*", evaluate_once(**parsed))
        .select(*feed.columns, *(raw_names.values() if keep_raw else ()))
        .transform(zero_view_amount)
    )


def default_quantity(quantity: ColumnOrName, default: int = 1) -> Column:
    """Replace a null quantity with ``default``."""
    return coalesce(quantity, lit(default))


def zero_view_amount(rows: DataFrame) -> DataFrame:
    """Set ``total_amount`` to zero for view events, regardless of the producer's value."""
    return rows.withColumn(
        "total_amount", when(is_view(), 0.0).otherwise(col("total_amount"))
    )


def add_ingest_time(rows: DataFrame, timestamp: Column | None = None) -> DataFrame:
    """Add ``ingest_time``. On a stream it defaults to the micro-batch time, stable on replay."""
    return rows.withColumn(
        "ingest_time", current_timestamp() if timestamp is None else timestamp
    )


def current_time_literal() -> Column:
    """Return the current time for :func:`add_ingest_time`, fixed across a batch job's outputs."""
    return timestamp_literal(datetime.now(timezone.utc))


def conform(valid_df: DataFrame) -> DataFrame:
    """Cast money columns to the event table's decimal types, rounding half up to cents."""
    money_columns = [name for name in valid_df.columns if name in MONEY_PRECISION]
    return valid_df.withColumns(
        {name: col(name).try_cast(STORED_TYPES[name]) for name in money_columns}
    )
