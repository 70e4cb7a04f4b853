"""Ingestion steps from raw CSV to accepted events, each exposed as a standalone job."""

from pyspark.sql import DataFrame, SparkSession

from eventdock.operators.acceptance import get_accepted_events
from eventdock.operators.cleaning import clean
from eventdock.operators.quality import label
from eventdock.reports.table_audits import counts_by
from eventdock.schema import EVENT_FIELDS
from eventdock.sources import datasets
from eventdock.sources.restored import read_restored, restore_landing
from eventdock.workspace import new_run_folder

FIELDS_SQL = ", ".join(EVENT_FIELDS)


def read_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived landing directory and read records from its completed files."""
    landing_dir = new_run_folder(spark, "landing")
    restore_landing(datasets.landing_files(spark, data_dir), landing_dir)
    return read_restored(spark, landing_dir).drop("landed_at")


LANDED_LINES_SQL = r"""
SELECT file_name, landed_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
FROM (SELECT *, list_filter(regexp_split_to_array(body, '\r\n|\r|\n'),
                            lambda line: regexp_matches(line, '[^ \t\v\f]')) AS lines
      FROM landing_files WHERE ends_with(file_name, '.csv'))
"""

CELLS_SQL = """
list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), ''))
"""

BINDING_SQL = """
SELECT file_name, landed_at, f[1] AS event_id, f[2] AS event_time,
       try_cast(regexp_extract(f[3], '^[+-]?[0-9]+$') AS BIGINT) AS user_id,
       f[4] AS session_id, f[5] AS event_type,
       try_cast(regexp_extract(f[6], '^[+-]?[0-9]+$') AS BIGINT) AS product_id,
       f[7] AS product_name, f[8] AS category, f[9] AS price,
       try_cast(regexp_extract(f[10], '^[+-]?[0-9]+$') AS INTEGER) AS quantity,
       f[11] AS total_amount
"""

LANDED_RECORDS_SQL = f"""
{BINDING_SQL} FROM (SELECT *, {CELLS_SQL} AS f FROM ({LANDED_LINES_SQL}) WHERE line_no > 1)
"""

READ_LANDING_CSV_SQL = f"SELECT * EXCLUDE (landed_at) FROM ({LANDED_RECORDS_SQL})"


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every feed row into typed columns. Unparseable values become null."""
    return clean(datasets.raw_events(spark, data_dir)).drop("file_name", "landed_at")


CLEANING_SQL = r"""
SELECT * REPLACE (
    CASE WHEN regexp_full_match(event_time,
        ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)? *')
    THEN try_cast(trim(event_time) AS TIMESTAMPTZ) END AS event_time,
    regexp_replace(event_type, '[ \t\n\v\f\r]', '', 'g') AS event_type,
    try_cast(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) AS price,
    coalesce(quantity, 1) AS quantity,
    CASE WHEN regexp_replace(event_type, '[ \t\n\v\f\r]', '', 'g') = 'view' THEN 0
    ELSE try_cast(regexp_replace(total_amount, '[^0-9.]', '', 'g') AS DOUBLE) END AS total_amount)
"""

CLEAN_EVENTS_SQL = f"SELECT row_id, {FIELDS_SQL} FROM ({CLEANING_SQL} FROM raw_events)"


def label_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each feed row with the first data quality rule it fails, or null if it is valid."""
    return label(clean(datasets.raw_events(spark, data_dir))).select(
        "row_id", "dq_error"
    )


RULE_OUTCOMES_SQL = """[
    {code: 'missing_event_id', fires: event_id IS NULL OR event_id = ''},
    {code: 'bad_event_time', fires: event_time IS NULL},
    {code: 'bad_event_type', fires: event_type NOT IN ('view', 'purchase')},
    {code: 'missing_user_id', fires: user_id IS NULL},
    {code: 'missing_product_id', fires: product_id IS NULL},
    {code: 'bad_price', fires: coalesce(price, -1) < 0},
    {code: 'bad_quantity', fires: quantity < 1},
    {code: 'bad_total_amount', fires: coalesce(total_amount, -1) < 0},
    {code: 'purchase_amount_mismatch',
     fires: event_type = 'purchase' AND abs(total_amount - price * quantity) > 0.01::DOUBLE},
    {code: 'null_session_id', fires: session_id IS NULL},
    {code: 'null_event_type', fires: event_type IS NULL},
    {code: 'null_product_name', fires: product_name IS NULL},
    {code: 'null_category', fires: category IS NULL},
    {code: 'price_overflow',
     fires: price > 1 AND try_cast(price::VARCHAR AS DECIMAL(10, 2)) IS NULL},
    {code: 'total_amount_overflow',
     fires: total_amount > 1 AND try_cast(total_amount::VARCHAR AS DECIMAL(12, 2)) IS NULL}
]"""

LABELLING_SQL = (
    f"SELECT *, list_filter({RULE_OUTCOMES_SQL}, lambda r: r.fires)[1].code AS dq_error"
)
LABELLED_SQL = f"{LABELLING_SQL} FROM ({CLEANING_SQL} FROM raw_events)"
VALID_SQL = f"SELECT * FROM ({LABELLED_SQL}) WHERE dq_error IS NULL"
LABEL_EVENTS_SQL = f"SELECT row_id, dq_error FROM ({LABELLED_SQL})"


def accept_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid delivery of each event, conformed to the event table schema."""
    return get_accepted_events(datasets.raw_events(spark, data_dir))


IN_CENTS_SQL = """
SELECT * REPLACE (try_cast(price::VARCHAR AS DECIMAL(10, 2)) AS price,
                  try_cast(total_amount::VARCHAR AS DECIMAL(12, 2)) AS total_amount)
"""

ACCEPT_EVENTS_SQL = f"""
SELECT {FIELDS_SQL}, landed_at AS ingest_time FROM ({IN_CENTS_SQL} FROM ({VALID_SQL}))
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at, row_id) = 1
"""

LATEST_COPIES_SQL = f"""
SELECT {FIELDS_SQL}, landed_at AS ingest_time FROM ({IN_CENTS_SQL} FROM ({VALID_SQL}))
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC, row_id DESC) = 1
"""


def accepted_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views and purchases that loading the feed would insert into an empty table."""
    return counts_by(
        get_accepted_events(datasets.raw_events(spark, data_dir), fields=["event_type"])
    )


ACCEPTED_COUNTS_BY_TYPE_SQL = f"""
SELECT event_type, count(*) AS n FROM ({ACCEPT_EVENTS_SQL}) GROUP BY ALL
"""
