"""Intermediate tables in the shared folder, and skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from eventdock.operators.skew import salted_join
from eventdock.session import overridden
from eventdock.workspace import new_run_folder

# Broadcasting this many numeric values takes tens of megabytes.
MAX_BROADCAST_VALUES = 4_000_000

# Per-row broadcast overhead, expressed as a number of values.
_VALUES_PER_ROW = 8

# Clean up upstream shuffle files, which are no longer needed once the table is written.
_MATERIALIZE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

TILE_KEYS = ("left_tile", "right_tile")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as a new Parquet table in the shared folder and read it back."""
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    with overridden(spark, _MATERIALIZE_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough.

    The size estimate assumes that columns hold numbers or collections of numbers.
    """
    return broadcast(df) if _is_small(df) else df


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized lookup table, broadcasting it if small and salting otherwise."""
    if _is_small(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, salt_by, how)


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    row_weight: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_KEYS`` to both sides to partition each join key's rows into tiles.

    ``row_weight`` is the fraction of one side of a tile that a row occupies. Each pair of left and
    right rows with the same key shares exactly one tile. Unmatched rows are dropped.
    """

    def count_tiles(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(ceil(F.sum(row_weight)).alias(name))

    def add_tile_keys(df: DataFrame, hashed_col: str, replicated_col: str) -> DataFrame:
        return (
            broadcast_or_salted_join(df, counts, keys, salt_by)
            .withColumn(hashed_col, pmod(xxhash64(salt_by), col(hashed_col)))
            .withColumn(
                replicated_col, explode(sequence(lit(0), col(replicated_col) - 1))
            )
        )

    left_tile, right_tile = TILE_KEYS
    counts = stored(
        count_tiles(left, left_tile).join(count_tiles(right, right_tile), list(keys)),
        "tiles",
    )
    return add_tile_keys(left, left_tile, right_tile), add_tile_keys(
        right, right_tile, left_tile
    )


def _is_small(df: DataFrame) -> bool:
    def count_values(field: StructField) -> Column:
        if isinstance(field.dataType, (ArrayType, MapType)):
            return size(field.name) + 2
        return lit(
            len(field.dataType) + 2 if isinstance(field.dataType, StructType) else 1
        )

    (total,) = df.agg(
        F.sum(sum(map(count_values, df.schema), lit(_VALUES_PER_ROW)))
    ).first()
    return (total or 0) <= MAX_BROADCAST_VALUES
