"""Jobs that produce synthetic, exported or deliberately delayed feeds for downstream loads."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventdock.functions.draws import DEFAULT_SEED
from eventdock.operators.synthesis import (
    CatalogSampler,
    Traffic,
    delay,
    generate_events,
)
from eventdock.schema import EVENT_FIELDS, FIELDS
from eventdock.sources import datasets
from eventdock.sources.landing import ROWS_PER_FILE, read_landing, write_landing
from eventdock.workspace import new_run_folder

FIRST_EVENT = datetime(2025, 4, 3, tzinfo=timezone.utc)


def synthesize_landing_files(
    spark: SparkSession,
    data_dir: str,
    n_rows: int | None = None,
    seed: int = DEFAULT_SEED,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Generate valid events from the product catalog, write them as CSV and read them back.

    `n_rows` defaults to the row count of the raw feed.
    """
    landing_dir = new_run_folder(spark, "synthetic")
    n_rows = datasets.raw_events(spark, data_dir).count() if n_rows is None else n_rows
    sampler = CatalogSampler(datasets.products(spark, data_dir))
    events = generate_events(spark.range(n_rows), sampler, Traffic(FIRST_EVENT, seed))
    write_landing(events, landing_dir, rows_per_file)
    typed_columns = [col(field.name).cast(field.stored) for field in FIELDS]
    return read_landing(spark, landing_dir).select(*typed_columns)


def export_landing_csv(
    spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Export the stored events as landing CSV files and read the records back."""
    landing_dir = new_run_folder(spark, "export")
    events = datasets.repartition_for_parallelism(
        datasets.stored_events(spark, data_dir)
    )
    write_landing(events, landing_dir, rows_per_file)
    return read_landing(spark, landing_dir).select(*EVENT_FIELDS)


EXPORT_LANDING_CSV_SQL = r"""
SELECT nullif(regexp_replace(event_id, '[\r\n]', ' ', 'g'), '') AS event_id,
       replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_time,
       user_id,
       nullif(regexp_replace(session_id, '[\r\n]', ' ', 'g'), '') AS session_id,
       nullif(regexp_replace(event_type, '[\r\n]', ' ', 'g'), '') AS event_type,
       product_id,
       nullif(regexp_replace(product_name, '[\r\n]', ' ', 'g'), '') AS product_name,
       nullif(regexp_replace(category, '[\r\n]', ' ', 'g'), '') AS category,
       price::VARCHAR AS price, quantity, total_amount::VARCHAR AS total_amount
FROM stored_events
"""


def delay_events(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Backdate 5% of stored events by 1 to 21 minutes, deterministically for a given seed."""
    delayed = delay(datasets.stored_events(spark, data_dir), seed=seed)
    return delayed.select("event_id", "original_time", "event_time", "delay_sec")
