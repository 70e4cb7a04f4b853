"""Generate any number of valid, reproducible synthetic events for load tests."""

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    expr,
    octet_length,
    timestamp_micros,
    when,
)

from eventdock.functions.draws import (
    DEFAULT_SEED,
    draw,
    uniform_integer,
    uniform_fraction,
    unique_uuid,
    weighted_choice,
)
from eventdock.functions.measures import is_purchase
from eventdock.functions.times import MICROS_PER_SECOND, epoch_micros, add_seconds
from eventdock.operators.ordered import Ordering, numbered
from eventdock.operators.skew import salt
from eventdock.schema import CATALOG_SCHEMA, FIELDS
from eventdock.workspace import truncate_lineage

# Demo products: product id, name, category and list price.
DEMO_CATALOG = (
    (101, "Wireless Mouse", "Electronics", Decimal("19.99")),
    (102, "Mechanical Keyboard", "Electronics", Decimal("79.99")),
    (103, "Water Bottle", "Home", Decimal("12.50")),
    (104, "Running Shoes", "Sports", Decimal("59.90")),
    (105, "Notebook", "Office", Decimal("3.99")),
    (106, "Backpack", "Travel", Decimal("34.95")),
    (107, "Coffee Beans", "Grocery", Decimal("14.25")),
    (108, "Headphones", "Electronics", Decimal("49.99")),
)

# The traffic mix in percent, then the fraction of late events and their delay range in seconds.
TYPE_WEIGHTS = {"view": 80, "purchase": 20}
QUANTITY_WEIGHTS = {1: 60, 2: 20, 3: 20}
LATE_SHARE = 0.05
LATE_SECONDS = (60, 1259)

MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class Traffic:
    """Traffic settings. Event ``n`` occurs ``n / events_per_second`` seconds after ``start``."""

    start: datetime
    seed: int = DEFAULT_SEED
    events_per_second: int = 20
    users: int = 5000


class CatalogSampler:
    """Samples products uniformly from a catalog."""

    def __init__(self, products: DataFrame):
        salted_ordering = Ordering([], ["product_id"], salt("product_id"))
        self._products = truncate_lineage(
            numbered(products, salted_ordering, "product_no")
        )
        row_bytes = (
            octet_length(concat("product_name", "category")) + _ROW_OVERHEAD_BYTES
        )
        self.size, n_bytes = self._products.agg(count("*"), F.sum(row_bytes)).first()
        if n_bytes and n_bytes <= MAX_BROADCAST_BYTES:
            self._products = broadcast(self._products)

    def assign(self, df: DataFrame, random_bits: Column) -> DataFrame:
        """Join each row to the product selected by its ``random_bits``."""
        if not self.size and not df.isEmpty():
            raise ValueError("Events can't be made from an empty catalog")
        assignments = df.withColumn(
            "product_no", uniform_integer(random_bits, 1, max(self.size, 1))
        )
        return assignments.join(self._products, "product_no")


def demo_catalog(spark: SparkSession) -> DataFrame:
    """Return eight demo products, for trying a load without a real catalog."""
    return spark.createDataFrame(DEMO_CATALOG, CATALOG_SCHEMA)


def generate_events(
    ids: DataFrame, sampler: CatalogSampler, traffic: Traffic
) -> DataFrame:
    """Generate one typed event per bigint ``id``, deterministically for a given id and seed."""
    seed, event_index = traffic.seed, col("id")
    offset = expr(f"id * {MICROS_PER_SECOND} div {traffic.events_per_second:d}")
    generated_columns = {
        "event_id": unique_uuid(seed, 2 * event_index),
        "session_id": unique_uuid(seed, 2 * event_index + 1),
        "event_time": timestamp_micros(offset + epoch_micros(traffic.start)),
        "user_id": uniform_integer(draw(seed, "user", event_index), 1, traffic.users),
        "event_type": weighted_choice(draw(seed, "type", event_index), TYPE_WEIGHTS),
    }
    quantity = weighted_choice(draw(seed, "quantity", event_index), QUANTITY_WEIGHTS)
    amount = col("price") * col("quantity")
    return (
        sampler.assign(ids, draw(seed, "product", event_index))
        .withColumns(generated_columns)
        .withColumn("quantity", when(is_purchase(), quantity).otherwise(1))
        .withColumn("total_amount", when(is_purchase(), amount).otherwise(0))
        .select(*(col(field.name).cast(field.stored) for field in FIELDS))
    )


def delay(
    events: DataFrame, fraction: float = LATE_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Backdate a fraction of the events to simulate late-arriving data.

    Adds ``original_time`` and ``delay_sec``.
    """
    is_late = uniform_fraction(draw(seed, "late", "event_id")) < fraction
    delay_seconds = uniform_integer(draw(seed, "delay", "event_id"), *LATE_SECONDS)
    return (
        events.withColumn("original_time", col("event_time"))
        .withColumn("delay_sec", when(is_late, delay_seconds).otherwise(0).cast("int"))
        .withColumn("event_time", add_seconds("original_time", -col("delay_sec")))
    )
