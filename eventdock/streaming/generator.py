"""A load test producer that publishes valid events to a landing folder at a steady rate."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame

from eventdock.operators.synthesis import (
    CatalogSampler,
    Traffic,
    delay,
    generate_events,
)
from eventdock.sources.landing import ROWS_PER_FILE, write_landing
from eventdock.sources.target import Batch
from eventdock.streaming.queries import Running, write_batches


def start_generator(
    products: DataFrame,
    config: Traffic,
    output_dir: str,
    checkpoint_dir: str,
    rows_per_file: int = ROWS_PER_FILE,
    late_fraction: float = 0,
) -> Running:
    """Publish full files at the configured rate: one at a time, or a batch a second at high rates.

    Events are timestamped just before publication, ignoring ``config.start``, so that their latency
    reflects the load. A restart may republish the latest events with the same ids.
    """
    spark = products.sparkSession
    sampler = CatalogSampler(products)
    files_per_batch = max(1, round(config.events_per_second / rows_per_file))
    rows_per_batch = files_per_batch * rows_per_file
    interval = rows_per_batch / config.events_per_second

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        start = datetime.now(timezone.utc) - timedelta(
            seconds=(batch.number + 1) * interval
        )
        ids = batch_df.select("value").toDF("id")
        events = generate_events(ids, sampler, replace(config, start=start))
        write_landing(
            delay(events, late_fraction, config.seed), output_dir, rows_per_file
        )

    rate_stream = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=rows_per_batch,
        numPartitions=min(files_per_batch, spark.sparkContext.defaultParallelism),
    )
    return Running(
        spark,
        generator=write_batches(rate_stream, publish_batch, checkpoint_dir, interval),
    )
