"""A blocked Bloom filter over the stored event ids, saved as a table so it scales to any size.

Each id sets a few bits of one small block, and each block is a row. Building the filter is
therefore an aggregation and probing it a join. It takes about 2.5 bytes per id, with a false
positive rate of about 1 in 500.
"""

import json
import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, pmod, xxhash64

from eventdock.operators.combining import union_by_name
from eventdock.operators.dedup import prefilter_stored_events
from eventdock.sources.folder import Folder
from eventdock.workspace import truncate_lineage

KEYS_PER_BLOCK = 16

_WORDS = ("word0", "word1", "word2", "word3")
_SIZE_FILE = "_size.json"


def build_bloom_filter(stored: DataFrame, path: str) -> None:
    """Build a Bloom filter over ``event_id`` and write it to a new folder at ``path``."""
    n_blocks = max(1, math.ceil(stored.count() / KEYS_PER_BLOCK))
    words = [bit_or(mask).alias(word) for word, mask in _bit_masks().items()]
    _hash_ids(stored, n_blocks).groupBy("block").agg(*words).write.parquet(path)
    Folder(stored.sparkSession, path).publish_text(
        _SIZE_FILE, json.dumps({"blocks": n_blocks})
    )


def probe_bloom_filter(spark: SparkSession, ids: DataFrame, path: str) -> DataFrame:
    """Return each ``event_id`` with a ``maybe_stored`` flag, which has no false negatives."""
    n_blocks = json.loads(Folder(spark, path).read_text(_SIZE_FILE))["blocks"]
    schema = ", ".join(f"{name} bigint" for name in ("block", *_WORDS))
    is_set = (col(word).bitwiseAND(mask) == mask for word, mask in _bit_masks().items())
    return (
        _hash_ids(ids, n_blocks)
        .join(spark.read.schema(schema).parquet(path), "block", "left")
        .select(
            "event_id", coalesce(reduce(and_, is_set), lit(False)).alias("maybe_stored")
        )
    )


def verify_bloom_matches(probe_results: DataFrame, stored: DataFrame) -> DataFrame:
    """Add an exact ``is_stored`` flag, looking up only the ids that matched the filter."""
    probe_results = truncate_lineage(probe_results)
    positives = probe_results.filter("maybe_stored")
    negatives = probe_results.filter("NOT maybe_stored")
    stored_keys = stored.select("event_id", lit(True).alias("is_stored"))
    verified = positives.join(
        prefilter_stored_events(stored_keys, positives, positives.count()),
        "event_id",
        "left",
    )
    return union_by_name(verified, negatives).fillna({"is_stored": False})


def _hash_ids(ids: DataFrame, n_blocks: int) -> DataFrame:
    return ids.select(
        "event_id",
        pmod(xxhash64(lit("block"), "event_id"), n_blocks).alias("block"),
        xxhash64(lit("bits"), "event_id").alias("bits"),
    )


def _bit_masks() -> dict[str, Column]:
    """Return an id's two-bit mask for each word. Six bits of its hash select each bit position."""

    def bit_mask(index: int) -> Column:
        return expr(f"shiftleft(1L, int(shiftrightunsigned(bits, {6 * index}) & 63))")

    return {
        word: bit_mask(2 * n).bitwiseOR(bit_mask(2 * n + 1))
        for n, word in enumerate(_WORDS)
    }
