"""Erase users from the event table and the quarantine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, isnotnull, isnull, lit, xxhash64

from eventdock.operators.skew import MAX_BROADCAST_ROWS, salted_join
from eventdock.sources.event_table import EventTable
from eventdock.sources.quarantine import prune_quarantine
from eventdock.sources.swaps import SwapManager
from eventdock.workspace import truncate_lineage


def erase_users(users: DataFrame, table: EventTable, quarantine_dir: str) -> list[str]:
    """Delete table and quarantine rows for every ``user_id`` in ``users``, which may be large.

    A quarantined row with a null ``user_id`` is also deleted if its ``event_id`` matches an erased
    event. Those ids come from the table, so it is rewritten last to make an interrupted erasure
    safe to retry. Date partitions without matching rows are not rewritten.

    Returns the directories of superseded files. The erasure is not complete until their owner
    deletes them.
    """
    users = truncate_lineage(users.select("user_id").dropna().distinct())
    use_broadcast = users.count() <= MAX_BROADCAST_ROWS

    def flag_by_user(df: DataFrame) -> DataFrame:
        return _flag_erased_rows(df, users, "user_id", use_broadcast)

    erased_df = flag_by_user(table.read()).filter(_is_erased())

    def drop_erased_rows(rejected_df: DataFrame) -> DataFrame:
        known_user_df = flag_by_user(rejected_df.filter(isnotnull("user_id")))
        null_user_df = _flag_erased_rows(
            rejected_df.filter(isnull("user_id")), erased_df, "event_id"
        )
        return (
            known_user_df.unionByName(null_user_df)
            .filter(~_is_erased())
            .select(*rejected_df.columns)
        )

    prune_quarantine(table.spark, quarantine_dir, drop_erased_rows)
    affected_dirs = table.folders(table.partitions_of(erased_df))
    events = table.read(affected_dirs)
    table.rewrite(
        flag_by_user(events).filter(~_is_erased()).select(*events.columns),
        affected_dirs,
    )
    return [
        *table.swaps.leftovers(),
        *SwapManager(table.spark, quarantine_dir).leftovers(),
    ]


def _flag_erased_rows(
    df: DataFrame, keys_df: DataFrame, join_key: str, use_broadcast: bool = False
) -> DataFrame:
    keys_df = keys_df.select(join_key, lit(True).alias("_erased"))
    if use_broadcast:
        return df.join(broadcast(keys_df), join_key, "left")
    return salted_join(df, keys_df, [join_key], xxhash64(*df.columns), "left")


def _is_erased() -> Column:
    return isnotnull("_erased")
