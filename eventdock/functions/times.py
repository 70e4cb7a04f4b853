"""Timestamp parsing, formatting and bucketing, always in UTC."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trim,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from eventdock.functions import ColumnOrName
from eventdock.functions.text import matches

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_DATE = r"\d{4}-\d\d-\d\d"
_DATETIME = rf"{_DATE}[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_ISO_TIMESTAMP = rf"{_DATE}T\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)"


def epoch_micros(dt: datetime) -> int:
    """Convert a timezone-aware datetime to exact microseconds since the Unix epoch."""
    return (dt - EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return timestamp_micros(lit(epoch_micros(dt)))


def parse_time(text: ColumnOrName) -> Column:
    """Parse a producer timestamp: a date with an optional time and offset, defaulting to UTC.

    Other formats and invalid dates return null. The format is validated first because a plain cast
    would also accept a bare year, or a time with no date, for which it assumes today.
    """
    text = trim(text)
    return (
        when(matches(text, _DATETIME + _ZONE), _normalize_utc_offset(text))
        .when(matches(text, _DATETIME), concat(text, lit("Z")))
        .when(matches(text, _DATE), concat(text, lit("T00:00:00Z")))
        .try_cast("timestamp")
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an explicit offset. Return null for any other input."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    candidates = (
        variant.try_cast("timestamp")
        for variant in (_normalize_utc_offset(text), with_seconds)
    )
    return when(matches(text, _ISO_TIMESTAMP), coalesce(*candidates))


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp like ``2025-03-04T05:06:07.080000+00:00``, omitting a zero fraction."""
    utc_epoch = lit("1970-01-01").cast("timestamp_ntz")
    datetime_str = timestamp_add("SECOND", unix_seconds(timestamp), utc_epoch).cast(
        "string"
    )
    micros = pmod(unix_micros(timestamp), MICROS_PER_SECOND)
    padded_micros = lpad(micros.cast("string"), 6, "0")
    fraction = when(micros > 0, concat(lit("."), padded_micros)).otherwise("")
    return concat(replace(datetime_str, lit(" "), lit("T")), fraction, lit("+00:00"))


def time_bucket_index(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket containing ``timestamp``."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def slot_start(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the start of the epoch-aligned time bucket containing ``timestamp``."""
    return timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the UTC week containing ``timestamp``."""
    return trunc(utc_date(timestamp), "week")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` after truncating each to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add a signed number of seconds to a timestamp."""
    micros = lit(seconds).cast("bigint") * MICROS_PER_SECOND
    return timestamp_micros(unix_micros(timestamp) + micros)


def _normalize_utc_offset(text: Column) -> Column:
    """Replace ``+00:00`` with ``Z``, which Spark parses faster."""
    return replace(text, lit("+00:00"), lit("Z"))
