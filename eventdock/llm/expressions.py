"""Helpers for building complex per-row expressions over array columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    element_at,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

from eventdock.functions import ColumnOrName, as_column

_SCAN_BLOCK = 256


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(as_column(text), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` use it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def once(value: Column) -> Column:
    """Wrap a ``withColumn`` expression so that a downstream filter doesn't re-evaluate it."""
    return explode(F.array(value))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum of an array of non-negative integers.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """
    zero = lit(0).cast("long")

    def scan(array: Column, initial: Column) -> Column:
        def append(acc: Column, value: Column) -> Column:
            return concat(acc, F.array(combine(element_at(acc, -1), value)))

        return aggregate(array, F.array(initial), append)

    def split_into_blocks(array: Column) -> Column:
        starts = sequence(lit(1), greatest(size(array), lit(1)), lit(_SCAN_BLOCK))
        return transform(starts, lambda start: F.slice(array, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: element_at(scan(block, zero), -1))
        initial_values = F.slice(scan(totals, zero), 1, size(blocks))
        scans = zip_with(
            blocks,
            initial_values,
            lambda b, init: F.slice(scan(b, init), 2, _SCAN_BLOCK),
        )
        return flatten(scans)

    return let(let(values, split_into_blocks), scan_blocks)
