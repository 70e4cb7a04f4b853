"""Running aggregates, lag and row numbers over window partitions too large for one task.

A plain window sorts all rows of a key in one task, and one loader, session or user may account for
a third of a table. These operators split each partition into blocks, run the window on every block
in parallel, and merge in the aggregate of the preceding blocks, using one summary row per block.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from eventdock.functions import ColumnOrName
from eventdock.operators.combining import union_by_name
from eventdock.operators.skew import has_hot_key
from eventdock.workspace import truncate_lineage


class Ordering(NamedTuple):
    """How rows are partitioned, sorted and split into blocks.

    Attributes:
        keys: Non-null columns that define the window partitions.
        order: Non-null columns that uniquely order the rows within a partition.
        block: A value that is non-decreasing within a partition and shared by a limited number of
            rows, such as a minute or a range of line numbers. It may be null for all rows of a
            small partition.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value``, with a function that merges two partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable sum that ignores nulls."""
    return MergeableAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def min_of(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable minimum that ignores nulls."""
    return MergeableAggregate(value, F.min, least)


def max_of(value: ColumnOrName) -> MergeableAggregate:
    """Return a mergeable maximum that ignores nulls."""
    return MergeableAggregate(value, F.max, greatest)


def assign_balanced_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, Ordering]:
    """Add a ``block`` to rows that have no natural one, and return them with their ordering.

    Only hot keys are split, into ranges of roughly equal size even if their rows cluster in time.
    """
    is_hot_key = has_hot_key(rows, keys)
    range_partitioned = rows.filter(is_hot_key).repartitionByRange(*keys, *order)
    # Range boundaries are sampled, so they would change if the DataFrame were recomputed.
    hot_rows = truncate_lineage(
        range_partitioned.withColumn("block", spark_partition_id())
    )
    return union_by_name(rows.filter(~is_hot_key), hot_rows), Ordering(
        keys, order, col("block")
    )


def with_running(
    rows: DataFrame,
    ordering: Ordering,
    *,
    inclusive: bool = True,
    **aggregates: MergeableAggregate
) -> DataFrame:
    """Add running aggregates per window partition, including the current row if ``inclusive``."""
    blocked = rows.withColumn("_block", ordering.block)
    block_keys = [*ordering.keys, "_block"]
    start = Window.unboundedPreceding
    end = Window.currentRow if inclusive else -1
    block_window = (
        Window.partitionBy(*block_keys).orderBy(*ordering.order).rowsBetween(start, end)
    )
    prefix_window = (
        Window.partitionBy(*ordering.keys).orderBy("_block").rowsBetween(start, -1)
    )

    block_aggs, prefix_aggs, combined = {}, [], {}
    for name, spec in aggregates.items():
        block_aggs[name] = spec.aggregate(spec.value)
        prefix_aggs.append(spec.aggregate(name).over(prefix_window).alias(name))
        combined[name] = spec.combine(col(name), col("_carried")[name])

    block_prefixes = (
        blocked.filter(isnotnull("_block"))
        .groupBy(*block_keys)
        .agg(*(aggregate.alias(name) for name, aggregate in block_aggs.items()))
        .select(*block_keys, struct(*prefix_aggs).alias("_carried"))
    )
    return (
        blocked.withColumns(
            {
                name: aggregate.over(block_window)
                for name, aggregate in block_aggs.items()
            }
        )
        .join(block_prefixes, block_keys, "left")
        .withColumns(combined)
        .select(*rows.columns, *aggregates)
    )


def with_previous(
    rows: DataFrame, ordering: Ordering, *columns: str, where: Column | None = None
) -> DataFrame:
    """Add ``previous``: the sort keys and ``columns`` of the last prior row matching ``where``."""
    candidate = struct(*ordering.order, *columns)
    if where is not None:
        candidate = when(where, candidate)
    return with_running(rows, ordering, inclusive=False, previous=max_of(candidate))


def numbered(rows: DataFrame, ordering: Ordering, name: str) -> DataFrame:
    """Add a 1-based row number per window partition, as a bigint column called ``name``."""
    return with_running(rows, ordering, **{name: sum_of(lit(1))})
