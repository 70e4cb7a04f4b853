"""The canonical event schema. Reader schemas, table definitions and rules derive from it."""

from typing import NamedTuple


class EventField(NamedTuple):
    """An event field and its Spark SQL type at each stage of a load."""

    name: str
    delivered: str
    cleaned: str
    stored: str


# Decimal precision of the stored monetary columns. The scale is always 2.
MONEY_PRECISION = {"price": 10, "total_amount": 12}

FIELDS = (
    EventField("event_id", "string", "string", "string"),
    EventField("event_time", "string", "timestamp", "timestamp"),
    EventField("user_id", "bigint", "bigint", "bigint"),
    EventField("session_id", "string", "string", "string"),
    EventField("event_type", "string", "string", "string"),
    EventField("product_id", "bigint", "bigint", "bigint"),
    EventField("product_name", "string", "string", "string"),
    EventField("category", "string", "string", "string"),
    EventField("price", "string", "double", f"decimal({MONEY_PRECISION['price']},2)"),
    EventField("quantity", "int", "int", "int"),
    EventField(
        "total_amount",
        "string",
        "double",
        f"decimal({MONEY_PRECISION['total_amount']},2)",
    ),
)

EVENT_TYPES = ("view", "purchase")

# Placeholder that producers send for a missing session ID. It does not imply a shared session.
UNKNOWN_SESSION = "unknown"

# Trigger interval in seconds, which is also the time budget for each micro-batch.
TRIGGER_SECONDS = 10

# How far a row may lag behind the latest event before it counts as late.
WATERMARK_MINUTES = 10

# Attribution window between a view and a purchase of the same product in the same session.
CONVERSION_SECONDS = 30 * 60

EVENT_FIELDS = tuple(field.name for field in FIELDS)
CONTENT_FIELDS = tuple(name for name in EVENT_FIELDS if name != "event_id")
STORED_TYPES = {field.name: field.stored for field in FIELDS} | {
    "ingest_time": "timestamp"
}
STORED_COLUMNS = tuple(STORED_TYPES)

RAW_SCHEMA = ", ".join(f"{field.name} {field.delivered}" for field in FIELDS)
CLEANED_SCHEMA = ", ".join(f"{field.name} {field.cleaned}" for field in FIELDS)
STORED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in STORED_TYPES.items()
)
QUARANTINE_SCHEMA = f"{CLEANED_SCHEMA}, ingest_time timestamp, dq_error string"
CATALOG_SCHEMA = ", ".join(
    f"{name} {STORED_TYPES[name]}"
    for name in ("product_id", "product_name", "category", "price")
)
