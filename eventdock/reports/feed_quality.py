"""Reports on data quality issues and load outcomes for delivered rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_repeat,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    nullif,
    posexplode,
    size,
    stack,
    struct,
    when,
)

from eventdock.functions.logic import first_match
from eventdock.functions.measures import is_purchase, producer
from eventdock.functions.money import parse_money
from eventdock.functions.text import is_blank
from eventdock.functions.times import (
    HOUR,
    MINUTE,
    seconds_between,
    slot_start,
    utc_date,
)
from eventdock.operators.acceptance import get_duplicate_deliveries
from eventdock.operators.cleaning import clean
from eventdock.operators.combining import merge_summaries
from eventdock.operators.dedup import first_copies, is_correction
from eventdock.operators.quality import (
    DEFAULT_RULES,
    Rule,
    label,
    rejection_counts,
    filter_valid_rows,
)
from eventdock.schema import CONTENT_FIELDS, EVENT_FIELDS, WATERMARK_MINUTES

# Number formats that are misparsed when only digits and dots are kept, in order of precedence.
MONEY_DISTORTION_PATTERNS = {
    "minus": "-",
    "exponent": "[0-9][eE][0-9]",
    "decimal_comma": ",[0-9]{1,2}(?![0-9])",
}


def error_rate(labelled: DataFrame) -> DataFrame:
    """Return one row with the overall rejection rate."""
    return labelled.agg(*rejection_counts())


def compute_hourly_error_rate(labelled: DataFrame) -> DataFrame:
    """Compute the rejection rate and most frequent rejection reason for each landing hour."""
    return (
        labelled.groupBy(slot_start("landed_at", HOUR).alias("hour_start"), "dq_error")
        .agg(count("*").alias("n"), count("dq_error").alias("failed"))
        .groupBy("hour_start")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("failed").alias("rejected"),
            (F.sum("failed") / F.sum("n")).alias("error_rate"),
            min_by("dq_error", struct(-col("failed"), "dq_error")).alias("top_error"),
        )
    )


def build_producer_scorecard(
    labelled: DataFrame, late_minutes: int = WATERMARK_MINUTES
) -> DataFrame:
    """Summarize each producer run's rejected rows and its late or future-dated valid rows.

    One clock running ahead advances the watermark for all producers, making the others' rows late.
    """
    delay_sec = when(isnull("dq_error"), seconds_between("event_time", "landed_at"))
    return labelled.groupBy(producer()).agg(
        count_distinct("file_name").alias("n_files"),
        *rejection_counts(),
        count_if(delay_sec > late_minutes * MINUTE).alias("late_rows"),
        count_if(delay_sec < 0).alias("ahead_rows"),
        F.max(when(delay_sec < 0, -delay_sec)).alias("max_ahead_sec"),
    )


def count_row_outcomes_by_file(labelled: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the rejected, duplicate, already stored and new rows in each file."""
    delivered_counts = labelled.groupBy("file_name").agg(*rejection_counts())
    valid = filter_valid_rows(labelled).select(
        "event_id", "landed_at", "row_id", "file_name"
    )
    accepted_counts = (
        _flag_stored_events(first_copies(valid), stored)
        .groupBy("file_name")
        .agg(
            count("*").alias("accepted"), count_if("is_stored").alias("already_stored")
        )
    )
    return (
        merge_summaries(["file_name"], delivered_counts, accepted_counts)
        .fillna(0)
        .select(
            "file_name",
            "n_rows",
            "rejected",
            (col("n_rows") - col("rejected") - col("accepted")).alias("repeated"),
            "already_stored",
            (col("accepted") - col("already_stored")).alias("new_rows"),
        )
    )


def profile_fields(feed: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Compute null, blank and distinct counts and the maximum length for each raw field."""
    value_counts = (
        feed.select(*(col(name).cast("string") for name in fields))
        .unpivot([], list(fields), "field", "value")
        .groupBy("field", "value")
        .count()
    )
    # Pad with zero-count rows so every field appears even when the feed is empty.
    padding = feed.sparkSession.range(1).select(
        explode(lit([*fields])), lit(None), lit(0)
    )
    return (
        value_counts.union(padding)
        .groupBy("field")
        .agg(
            F.sum("count").alias("n_rows"),
            _sum_counts_where(isnull("value")).alias("n_null"),
            _sum_counts_where(is_blank(col("value"))).alias("n_blank"),
            count("value").alias("n_distinct"),
            F.max(length("value")).alias("max_length"),
        )
    )


def count_rule_failures(
    cleaned: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Count each rule's failures overall, as a row's first failure, and as its only failure."""
    failure_flags = array(*(rule.fires().eqNullSafe(True) for rule in rules))
    outcome_counts = cleaned.groupBy(failure_flags.alias("outcomes")).count()
    # Pad with a zero-count row so every rule appears even when the feed is empty.
    all_pass = array_repeat(lit(False), len(rules))
    padding = cleaned.sparkSession.range(1).select(all_pass, lit(0))

    rule_no = col("position") + 1
    is_failure = col("fires")
    error_code = element_at(lit([rule.code for rule in rules]), rule_no)
    n_failures = size(array_remove("outcomes", False))
    return (
        outcome_counts.union(padding)
        .select("*", posexplode("outcomes").alias("position", "fires"))
        .groupBy(error_code.alias("dq_error"), rule_no.alias("rule_no"))
        .agg(
            _sum_counts_where(is_failure).alias("fired"),
            _sum_counts_where(array_position("outcomes", True) == rule_no).alias(
                "fired_first"
            ),
            _sum_counts_where(is_failure & (n_failures == 1)).alias("fired_alone"),
        )
    )


def find_distorted_money_values(feed: DataFrame) -> DataFrame:
    """Find monetary values that are misparsed during cleaning but still pass validation."""
    any_issue = "|".join(MONEY_DISTORTION_PATTERNS.values())
    flagged = feed.filter(
        col("price").rlike(any_issue) | col("total_amount").rlike(any_issue)
    )
    price = lit("price"), "raw_price", "price"
    amount = (
        lit("total_amount"),
        when(is_purchase(), col("raw_total_amount")),
        "total_amount",
    )
    unpivoted = stack(lit(2), *price, *amount).alias(
        "field", "raw_text", "cleaned_value"
    )
    issue = first_match(
        (col("raw_text").rlike(pattern), name)
        for name, pattern in MONEY_DISTORTION_PATTERNS.items()
    )
    return (
        filter_valid_rows(label(clean(flagged, keep_raw=True)))
        .select("row_id", unpivoted)
        .select(
            "row_id",
            "field",
            issue.alias("issue"),
            "raw_text",
            "cleaned_value",
            parse_money("raw_text", keep_sign=True).alias("signed_value"),
        )
        .filter(isnotnull("issue"))
    )


def find_conflicting_duplicates(feed: DataFrame) -> DataFrame:
    """Find events with conflicting valid duplicates, of which deduplication silently keeps one."""
    versions = (
        get_duplicate_deliveries(feed)
        .groupBy(*EVENT_FIELDS)
        .agg(
            count("*").alias("n"),
            F.min("landed_at").alias("since"),
            F.max("landed_at").alias("until"),
        )
    )
    differing_fields = (
        when(F.min(name) != F.max(name), name) for name in CONTENT_FIELDS
    )
    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("n").alias("copies"),
            count("*").alias("versions"),
            concat_ws(",", *differing_fields).alias("differing_fields"),
            F.min("since").alias("first_landed_at"),
            F.max("until").alias("last_landed_at"),
        )
        .filter(col("versions") > 1)
    )


def find_changed_resends(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Find accepted events that an upsert would apply as corrections but a regular load ignores."""
    existing = stored.select(
        "event_id", struct(*CONTENT_FIELDS, "ingest_time").alias("old")
    )
    differing_fields = (
        when(col(name) != col("old")[name], name) for name in CONTENT_FIELDS
    )
    return (
        accepted.join(existing, "event_id")
        .filter(is_correction(col("old")))
        .select(
            "event_id",
            concat_ws(",", *differing_fields).alias("differing_fields"),
            (col("total_amount") - col("old.total_amount")).alias("amount_change"),
            col("old.ingest_time").alias("stored_at"),
            col("ingest_time").alias("resent_at"),
        )
    )


def summarize_quarantine(rejected: DataFrame, stored: DataFrame) -> DataFrame:
    """Summarize quarantined rows by date and reason, including how many events were also stored."""
    keys = ["reject_date", "dq_error"]
    quarantined = rejected.select(
        utc_date("ingest_time").alias("reject_date"),
        "dq_error",
        nullif("event_id", lit("")).alias("event_id"),
        "user_id",
    )
    row_counts = quarantined.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        count_if(isnull("event_id")).alias("rows_without_id"),
        count_distinct("user_id").alias("n_users"),
    )
    event_ids = quarantined.filter(isnotnull("event_id")).drop("user_id").distinct()
    event_counts = (
        _flag_stored_events(event_ids, stored)
        .groupBy(*keys)
        .agg(count("*").alias("n_events"), count_if("is_stored").alias("events_stored"))
    )
    missing = (col("n_events") - col("events_stored")).alias("events_missing")
    return (
        merge_summaries(keys, row_counts, event_counts)
        .fillna(0)
        .select(
            *keys,
            "n_rows",
            "rows_without_id",
            "n_events",
            "events_stored",
            missing,
            "n_users",
        )
    )


def _sum_counts_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def _flag_stored_events(df: DataFrame, stored: DataFrame) -> DataFrame:
    stored_ids = stored.select("event_id", lit(True).alias("is_stored"))
    return df.join(stored_ids, "event_id", "left")
