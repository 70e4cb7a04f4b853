"""Combine DataFrames with different schemas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Merge summaries that have one row per key, like a full outer join in a single shuffle."""
    combined = union_by_name(*summaries)
    measures = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(*(F.max(name).alias(name) for name in measures))
