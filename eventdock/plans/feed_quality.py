"""Data quality reports for the raw feed and the quarantine table."""

from pyspark.sql import DataFrame, SparkSession

from eventdock.functions.draws import DEFAULT_SEED
from eventdock.operators.acceptance import get_accepted_events
from eventdock.operators.cleaning import clean
from eventdock.operators.quality import label
from eventdock.operators.sampling import sample_per_group
from eventdock.plans.feed import (
    CLEANING_SQL,
    FIELDS_SQL,
    LABELLED_SQL,
    LATEST_COPIES_SQL,
    RULE_OUTCOMES_SQL,
    VALID_SQL,
)
from eventdock.reports import feed_quality
from eventdock.schema import EVENT_FIELDS
from eventdock.sources import datasets


def feed_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's overall rejection rate as a single row."""
    return feed_quality.error_rate(label(clean(datasets.raw_events(spark, data_dir))))


FEED_ERROR_RATE_SQL = f"""
SELECT count(*) AS n_rows, count(dq_error) AS rejected, rejected / nullif(n_rows, 0) AS error_rate
FROM ({LABELLED_SQL})
"""


def hourly_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rejection rate and most common error for each hour of the feed."""
    return feed_quality.compute_hourly_error_rate(
        label(clean(datasets.raw_events(spark, data_dir)))
    )


HOURLY_ERROR_RATE_SQL = f"""
SELECT hour_start, count(*) AS n_rows, count(dq_error) AS rejected, rejected / n_rows AS error_rate,
       first(dq_error ORDER BY alike DESC, dq_error) AS top_error
FROM (SELECT date_trunc('hour', landed_at) AS hour_start, dq_error,
             count(dq_error) OVER (PARTITION BY hour_start, dq_error) AS alike
      FROM ({LABELLED_SQL}))
GROUP BY hour_start
"""


def producer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, late and future-dated (clock-skewed) rows per producer run."""
    return feed_quality.build_producer_scorecard(
        label(clean(datasets.raw_events(spark, data_dir)))
    )


PRODUCER_SCORECARD_SQL = f"""
SELECT split_part(file_name, '/', 1) AS folder, count(DISTINCT file_name) AS n_files,
       count(*) AS n_rows, count(dq_error) AS rejected, rejected / n_rows AS error_rate,
       count(*) FILTER (ahead < -600) AS late_rows, count(*) FILTER (ahead > 0) AS ahead_rows,
       max(ahead) FILTER (ahead > 0) AS max_ahead_sec
FROM (SELECT *, if(dq_error IS NULL, (epoch_us(event_time) - epoch_us(landed_at)) / 1e6, NULL) ahead
      FROM ({LABELLED_SQL}))
GROUP BY 1
"""


def file_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, duplicate, already stored and new rows per source file."""
    return feed_quality.count_row_outcomes_by_file(
        label(clean(datasets.raw_events(spark, data_dir))),
        datasets.stored_events(spark, data_dir),
    )


FILE_ACCOUNTING_SQL = f"""
WITH fates AS (
    SELECT file_name, CASE
        WHEN dq_error IS NOT NULL THEN 'rejected'
        WHEN row_number() OVER (PARTITION BY event_id, dq_error ORDER BY landed_at, row_id) > 1
            THEN 'repeated'
        WHEN event_id IN (SELECT event_id FROM stored_events) THEN 'stored'
        ELSE 'new' END AS fate
    FROM ({LABELLED_SQL})
)
SELECT file_name, count(*) AS n_rows, count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'repeated') AS repeated,
       count(*) FILTER (fate = 'stored') AS already_stored,
       count(*) FILTER (fate = 'new') AS new_rows
FROM fates GROUP BY ALL
"""


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed field: null, blank and distinct counts, and maximum length."""
    return feed_quality.profile_fields(datasets.raw_events(spark, data_dir))


FEED_COMPLETENESS_SQL = " UNION ALL ".join(rf"""
    SELECT '{name}' AS field, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count(*) FILTER (regexp_full_match({name}::VARCHAR, '[ \t\n\v\f\r]*')) AS n_blank,
           count(DISTINCT {name}) AS n_distinct, max(length({name}::VARCHAR))::INTEGER AS max_length
    FROM raw_events
    """ for name in EVENT_FIELDS)


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per rule, including those masked by earlier rules, to show a fix's impact."""
    return feed_quality.count_rule_failures(clean(datasets.raw_events(spark, data_dir)))


RULE_FAILURE_COUNTS_SQL = f"""
WITH tested AS (
    SELECT row_id, {RULE_OUTCOMES_SQL} AS rules, list_filter(rules, lambda r: r.fires) AS failed
    FROM ({CLEANING_SQL} FROM (FROM raw_events UNION ALL BY NAME SELECT NULL AS row_id))
)
SELECT rule.code AS dq_error, rule_no::INTEGER AS rule_no,
       count(row_id) FILTER (rule.fires) AS fired,
       count(row_id) FILTER (failed[1].code = rule.code) AS fired_first,
       count(row_id) FILTER (rule.fires AND len(failed) = 1) AS fired_alone
FROM (SELECT *, unnest(rules) AS rule, generate_subscripts(rules, 1) AS rule_no FROM tested)
GROUP BY ALL
"""


def distorted_money_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted monetary values that lost a sign, exponent or decimal comma in cleaning."""
    return feed_quality.find_distorted_money_values(
        datasets.raw_events(spark, data_dir)
    )


DISTORTED_MONEY_VALUES_SQL = f"""
WITH valid AS ({VALID_SQL}), money AS (
    SELECT row_id, 'price' AS field, r.price AS raw_text, v.price AS cleaned_value
    FROM valid v JOIN raw_events r USING (row_id)
    UNION ALL
    SELECT row_id, 'total_amount', r.total_amount, v.total_amount
    FROM valid v JOIN raw_events r USING (row_id) WHERE v.event_type = 'purchase'
)
SELECT row_id, field,
       CASE WHEN contains(raw_text, '-') THEN 'minus'
            WHEN regexp_matches(raw_text, '[0-9][eE][0-9]') THEN 'exponent'
            WHEN regexp_matches(raw_text, ',[0-9][0-9]?($|[^0-9])') THEN 'decimal_comma'
       END AS issue,
       raw_text, cleaned_value,
       try_cast(regexp_replace(raw_text, '[^0-9.-]', '', 'g') AS DOUBLE) AS signed_value
FROM money WHERE issue IS NOT NULL
"""


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that were delivered more than once with conflicting values."""
    return feed_quality.find_conflicting_duplicates(
        datasets.raw_events(spark, data_dir)
    )


DIFFERING_FIELDS_SQL = ", ".join(
    f"if(count(DISTINCT {name}) > 1, '{name}', NULL)" for name in EVENT_FIELDS
)

CONFLICTING_DUPLICATES_SQL = f"""
SELECT event_id, count(*) AS copies, count(DISTINCT ({FIELDS_SQL})) AS versions,
       concat_ws(',', {DIFFERING_FIELDS_SQL}) AS differing_fields,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM ({VALID_SQL}) GROUP BY event_id HAVING versions > 1
"""


def changed_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the upsert by finding stored events with a newer, changed version in the feed."""
    latest_events = get_accepted_events(
        datasets.raw_events(spark, data_dir), latest=True
    )
    return feed_quality.find_changed_resends(
        latest_events, datasets.stored_events(spark, data_dir)
    )


CHANGED_FIELDS_SQL = ", ".join(
    f"if(r.{name} != s.{name}, '{name}', NULL)" for name in EVENT_FIELDS
)

CHANGED_RESENDS_SQL = f"""
SELECT event_id, concat_ws(',', {CHANGED_FIELDS_SQL}) AS differing_fields,
       (r.total_amount - s.total_amount)::DECIMAL(13, 2) AS amount_change,
       s.ingest_time AS stored_at, r.ingest_time AS resent_at
FROM ({LATEST_COPIES_SQL}) r JOIN stored_events s USING (event_id)
WHERE differing_fields != '' AND r.ingest_time > s.ingest_time
"""


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantined rows by date and error, counting events that were also stored."""
    return feed_quality.summarize_quarantine(
        datasets.rejected_events(spark, data_dir),
        datasets.stored_events(spark, data_dir),
    )


QUARANTINE_SUMMARY_SQL = """
SELECT r.ingest_time::DATE AS reject_date, dq_error, count(*) AS n_rows,
       n_rows - count(nullif(r.event_id, '')) AS rows_without_id,
       count(DISTINCT nullif(r.event_id, '')) AS n_events,
       count(DISTINCT s.event_id) AS events_stored, n_events - events_stored AS events_missing,
       count(DISTINCT r.user_id) AS n_users
FROM rejected_events r LEFT JOIN stored_events s ON nullif(r.event_id, '') = s.event_id
GROUP BY 1, 2
"""


def sample_quarantine(
    spark: SparkSession, data_dir: str, sample_size: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of quarantined rows per error for manual review."""
    rejected = datasets.rejected_events(spark, data_dir)
    return sample_per_group(
        rejected, "dq_error", sample_size, seed, count_as="reason_rows"
    )
