"""Helpers for building small test inputs. All values are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from eventdock.schema import EVENT_FIELDS
from eventdock.sources.datasets import SCHEMAS

NOON = datetime(2025, 4, 1, 12, tzinfo=timezone.utc)
HEADER = ",".join(EVENT_FIELDS)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, **timedelta_kwargs)


def make_raw_event(event_id: str | None = "e", **overrides) -> dict:
    """Build a raw feed row, defaulting to a valid purchase event."""
    return {
        "row_id": 0,
        "file_name": "run/events.csv",
        "landed_at": at(1),
        "event_id": event_id,
        "event_time": NOON.isoformat(),
        "user_id": 1,
        "session_id": "s",
        "event_type": "purchase",
        "product_id": 1,
        "product_name": "Lamp",
        "category": "Home",
        "price": "19.99",
        "quantity": 2,
        "total_amount": "39.98",
    } | overrides


def make_stored_event(event_id: str = "e", **overrides) -> dict:
    """Build an event table row, defaulting to a view event."""
    return {
        "event_id": event_id,
        "event_time": NOON,
        "user_id": 1,
        "session_id": "s",
        "event_type": "view",
        "product_id": 1,
        "product_name": "Lamp",
        "category": "Home",
        "price": Decimal("19.99"),
        "quantity": 1,
        "total_amount": Decimal("0.00"),
        "ingest_time": at(1),
    } | overrides


def make_log_line(batch_id=0, rows=200, seconds=1.0, **overrides) -> str:
    """Build a JSON metrics log line with valid defaults."""
    metrics = {
        "batch_id": batch_id,
        "rows": rows,
        "batch_time_sec": seconds,
        "rows_per_sec": 200.0,
        "avg_event_latency_sec": 4.5,
        "timestamp_utc": NOON.isoformat(),
    }
    return json.dumps(metrics | overrides)


def make_log_rows(lines: list[str], log_name: str = "log") -> list[dict]:
    """Convert the lines of one log to rows with 1-based line numbers."""
    return [
        {"log_name": log_name, "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]


def csv_line(row: dict, quote_all: bool = False) -> str:
    """Serialise a raw event as a CSV record for a landing file."""
    cells = ["" if row[name] is None else str(row[name]) for name in EVENT_FIELDS]
    return ",".join(
        (
            '"' + cell.replace('"', '""') + '"'
            if quote_all or set(cell) & set(',"')
            else cell
        )
        for cell in cells
    )


def write_landing_file(folder: Path, name: str, *events: dict) -> Path:
    """Write a landing CSV atomically by renaming a temporary file, as a producer does."""
    folder.mkdir(parents=True, exist_ok=True)
    temp_path = folder / f"{name}.tmp"
    temp_path.write_text(
        "\n".join([HEADER, *map(csv_line, events)]) + "\n", encoding="utf-8"
    )
    return temp_path.rename(folder / f"{name}.csv")


def make_archived_files(n_files: int, records_per_file: int = 1) -> list[dict]:
    """Build ``landing_files`` rows with arrival times one minute apart and unique event IDs."""

    def make_csv_body(n: int) -> str:
        return "\n".join(
            [
                HEADER,
                *(
                    csv_line(make_raw_event(f"e{n}-{m}"))
                    for m in range(records_per_file)
                ),
            ]
        )

    return [
        {"file_name": f"{n}.csv", "landed_at": at(n), "body": make_csv_body(n)}
        for n in range(n_files)
    ]


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a dataset name or a DDL schema string."""
    fields = (column.split(" ") for column in SCHEMAS.get(schema, schema).split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from rows using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_datasets(folder: Path, **rows: list[dict]) -> str:
    """Write all datasets to a folder as Parquet. Omitted datasets are written as empty tables."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_dataset(data_dir: str, name: str) -> list[dict]:
    """Read a dataset's rows as dicts for brute-force reference implementations."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
