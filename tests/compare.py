"""Helpers for comparing Spark results with DuckDB query results and plain Python values."""

import io
import math
from collections import Counter
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from eventdock.sources.datasets import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Like :func:`collect_rows`, but return each row as a dictionary."""
    return [dict(zip(result.schema.names, row)) for row in collect_rows(result)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_results_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows_equal(collect_rows(actual), collect_rows(expected))


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, ignoring row order and float rounding errors."""
    actual_counts = Counter(actual)
    expected_counts = Counter(expected)
    unexpected = sorted((actual_counts - expected_counts).elements(), key=_row_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_row_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert len(actual_row) == len(
            expected_row
        ), f"found {actual_row}, wanted {expected_row}"
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _row_sort_key(row: tuple) -> tuple:
    exact_key = [
        (0, 0) if v is None else (1, 0 if isinstance(v, float) else v) for v in row
    ]
    return exact_key, [f"{value:.6e}" for value in row if isinstance(value, float)]
