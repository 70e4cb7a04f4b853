"""Mitigate data skew when a hot key, such as a guest account, holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    when,
    xxhash64,
)

from eventdock.functions import ColumnOrName
from eventdock.workspace import truncate_lineage

# Must be a power of two, because salts are computed by masking a hash.
SALTS = 1024

# At a few numeric columns per row, this limits a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

# Minimum and maximum number of counters in a frequent-items sketch. The maximum is Spark's limit.
_COUNTERS = (50, 10_000)


def salt(*salt_by: ColumnOrName) -> Column:
    """Hash a row's values into one of ``SALTS`` buckets, deterministically across task retries."""
    return xxhash64(*salt_by).bitwiseAND(SALTS - 1)


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of every key with over a quarter of one task's share of ``rows``.

    One scan finds a bounded number of candidates with a frequent-items sketch. A second counts only
    those, avoiding a shuffle of all keys. A key with fewer than ``SALTS`` rows is never hot.
    """
    min_counters, max_counters = _COUNTERS
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_counters = min(max(4 * n_partitions, min_counters), max_counters)
    hashes = rows.select(xxhash64(*keys).alias("key"))
    key = col("key")
    (candidates,) = hashes.freqItems(["key"], 1 / n_counters).first()
    counts = dict(hashes.groupBy(when(key.isin(candidates), key)).count().collect())
    threshold = max(sum(counts.values()) / n_counters, SALTS)
    return [candidate for candidate in candidates if counts[candidate] > threshold]


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that matches the hot keys of ``rows``, including any hash collisions."""
    return xxhash64(*keys).isin(find_hot_key_hashes(rows, keys))


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], salt_by: ColumnOrName, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, like a window partitioned by ``keys``.

    A window sends a whole group to one task. Here the rows are salted by ``salt_by``, which should
    vary within a group, and the aggregates are replicated for each salt. Keys must be non-null.
    """
    salted = rows.withColumn("_salt", salt(salt_by))
    measures = [measure.alias(name) for name, measure in aggregates.items()]
    replicated = (
        salted.groupBy(*keys)
        .agg(collect_set("_salt").alias("_salts"), *measures)
        .select(*keys, *aggregates, explode("_salts").alias("_salt"))
    )
    return salted.join(replicated, [*keys, "_salt"]).select(*rows.columns, *aggregates)


def salted_join(
    rows: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Perform a many-to-one ``inner`` or ``left`` join of ``rows`` to ``entries``.

    Rows with hot keys are salted by ``salt_by``, and their entries are replicated for every salt.
    """
    is_hot_key = has_hot_key(rows, keys)
    salted = rows.withColumn("_salt", when(is_hot_key, salt(salt_by)).otherwise(0))
    salts = sequence(lit(0), when(is_hot_key, SALTS - 1).otherwise(0))
    replicated = entries.withColumn("_salt", explode(salts))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join to a usually small lookup table of fixed row width, falling back to :func:`salted_join`.

    ``entries`` is computed once and broadcast if its row count allows, to avoid shuffling ``rows``.
    Adaptive query execution would also switch to a broadcast, but only after starting the shuffle.
    """
    entries = truncate_lineage(entries)
    if entries.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(entries), list(keys), how)
    return salted_join(rows, entries, keys, salt_by, how)


def prefilter_groups(
    rows: DataFrame, keys: Sequence[str], salt_by: ColumnOrName, having: Column
) -> DataFrame:
    """Keep the groups that satisfy the aggregate condition ``having``, with rare false positives.

    This is a cheap prefilter when few groups match. Rows are grouped by a hash of their keys, so
    the condition must stay true when a collision adds rows to a group.
    """
    hashed = rows.withColumn("_group", xxhash64(*keys))
    matching_groups = (
        hashed.groupBy("_group")
        .agg(having.alias("_wanted"))
        .filter("_wanted")
        .select("_group")
    )
    return lookup_join(hashed, matching_groups, ["_group"], salt_by).drop("_group")
