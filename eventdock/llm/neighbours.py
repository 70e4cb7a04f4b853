"""Approximate nearest neighbour search using multiprobe cross-polytope LSH and exact reranking.

The number of buckets to probe depends on the data, so it is tuned empirically: a sample of queries
is searched by brute force, and the probe count is increased until it meets the target recall.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    dense_rank,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    mode,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from eventdock.llm.cross_polytope import CrossPolytopeHasher
from eventdock.llm.tables import TILE_KEYS, stored, assign_tiles

_TILE_ROWS = 1024
_PROBES_AT_ONCE = 1 << 15
_BUCKET = ["dimensions", "bucket"]
_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class SearchSettings(NamedTuple):
    """Settings for building and searching the LSH index.

    Attributes:
        n_tables: Number of hash tables. Each row is assigned to one bucket per table.
        bucket_rows: Target number of rows per bucket, which determines the bucket count.
        recall: Fraction of true neighbours that the trial queries must retrieve.
        trial_queries: Number of queries, sampled by id hash, that are also searched exactly.
        seed: Random seed for the hash functions.
    """

    n_tables: int = 10
    bucket_rows: int = 256
    recall: float = 0.96
    trial_queries: int = 100
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate ``k`` nearest ``vectors`` for each query, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, one-based ``rank``,
    ``vec_id`` and ``score``, the double-precision Euclidean distance between the original vectors.
    Ties go to the smaller id. Queries with fewer than ``k`` candidates fall back to exact search.

    Rows are skipped if the id is null, or the vector is null, empty, all zeros, or has a null or
    non-finite component. Only vectors of equal length are compared. Duplicate rows count once.
    The result is empty if either input is empty. Other columns are ignored.
    """
    vectors = stored(_limit_duplicate_vectors(vectors, k), "vectors")
    queries = _filter_valid_vectors(queries).distinct()
    queries = stored(queries, "queries")
    n_rows, dimensions = vectors.agg(F.count("*"), mode("dimensions")).first()
    width = 1 << ((dimensions or 1) - 1).bit_length()
    bits = max(ceil(log2(max(n_rows / settings.bucket_rows, 1))), width.bit_length())
    hasher = CrossPolytopeHasher(width, bits, settings.n_tables, settings.seed)

    n_probes = _probes_needed(hasher, vectors, queries, k, settings)
    index = stored(_assign_buckets(vectors, hasher, 1), "index")
    probes = stored(_assign_buckets(queries, hasher, n_probes), "probes")
    neighbours = stored(_search(index, probes, k), "neighbours")

    complete_query_ids = neighbours.where(col("rank") == k).select(
        col("query_id").alias("vec_id")
    )
    fallback_queries = stored(
        queries.join(complete_query_ids, "vec_id", "anti"), "queries"
    )
    if fallback_queries.isEmpty():
        return neighbours
    neighbours = neighbours.join(
        fallback_queries.select(col("vec_id").alias("query_id")), "query_id", "anti"
    )
    return neighbours.unionByName(_search_brute_force(vectors, fallback_queries, k))


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Run a tiled brute-force version of :func:`nearest_neighbours`, for measuring recall."""
    return _search_brute_force(
        _filter_valid_vectors(vectors).distinct(),
        stored(_filter_valid_vectors(queries), "queries"),
        k,
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_rows = rows.where(
        isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    )
    return valid_rows.select(
        col("vec_id").cast("long"), vector, size(vector).alias("dimensions")
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per embedding. Duplicates tie, so no others can be returned."""
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    ranked = _filter_valid_vectors(vectors).distinct().withColumn("place", row_number)
    return ranked.where(col("place") <= k + 1).drop("place")


def _probes_needed(
    hasher: CrossPolytopeHasher,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings,
) -> int:
    sample = queries.orderBy(xxhash64("vec_id")).limit(settings.trial_queries)
    sample = stored(sample, "trial")
    ground_truth = _search_brute_force(vectors, sample, k).select("query_id", "vec_id")
    targets = _assign_buckets(
        vectors.join(broadcast(ground_truth), "vec_id"), hasher, 1
    )
    buckets = targets.groupBy("query_id").agg(collect_list("buckets")).collect()
    target_buckets = {
        query_id: np.array(bucket_ids) % (1 << hasher.bits)
        for query_id, bucket_ids in buckets
    }
    trial_queries = [row for row in sample.collect() if row.vec_id in target_buckets]

    count = 64
    while trial_queries:
        count = min(count, 1 << hasher.bits)
        first_hit_ranks = []
        for query in trial_queries:
            probed_buckets = hasher.probes(np.array([query.embedding]), count)
            is_hit = (probed_buckets == target_buckets[query.vec_id][:, :, None]).any(
                axis=1
            )
            first_hit_ranks += np.where(
                is_hit.any(axis=1), is_hit.argmax(axis=1) + 1, count + 1
            ).tolist()
        required_probes = int(
            np.quantile(first_hit_ranks, settings.recall, method="higher")
        )
        if required_probes <= count:
            return required_probes
        count *= 4
    return 1


def _assign_buckets(
    rows: DataFrame, hasher: CrossPolytopeHasher, count: int
) -> DataFrame:
    schema = rows.withColumn("buckets", lit(None).cast("array<long>")).schema
    return rows.mapInArrow(partial(_hash_batches, hasher=hasher, count=count), schema)


def _hash_batches(
    batches: Iterator[pa.RecordBatch], hasher: CrossPolytopeHasher, count: int
) -> Iterator[pa.RecordBatch]:
    table_offsets = np.arange(hasher.n_tables)[:, None] << hasher.bits
    chunk_size = max(_PROBES_AT_ONCE // (count * hasher.n_tables), 1)
    for batch in batches:
        for dimensions in batch["dimensions"].unique():
            same_dim_rows = batch.filter(pc.equal(batch["dimensions"], dimensions))
            for start in range(0, len(same_dim_rows), chunk_size):
                rows = same_dim_rows[start : start + chunk_size]
                buckets = (
                    hasher.probes(_to_matrix(rows), count) + table_offsets
                ).reshape(len(rows), -1)
                yield rows.append_column(
                    "buckets", pa.array(list(buckets), pa.list_(pa.int64()))
                )


def _search_brute_force(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    single_bucket = array(lit(0))
    return _search(
        vectors.withColumn("buckets", single_bucket),
        queries.withColumn("buckets", single_bucket),
        k,
    )


def _search(index: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    def rerank(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return (
            _nearest_in_tile(queries, rows, k)
            if queries and rows
            else _FOUND.empty_table()
        )

    bucket = explode("buckets").alias("bucket")
    sides = (
        side.select("vec_id", "embedding", "dimensions", bucket)
        for side in (probes, index)
    )
    tiles = assign_tiles(*sides, _BUCKET, "vec_id", lit(1 / _TILE_ROWS))
    query_groups, index_groups = (side.groupBy(*_BUCKET, *TILE_KEYS) for side in tiles)
    # Duplicate hits from different tables share a rank. Spark first limits each task to k ranks.
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        query_groups.cogroup(index_groups)
        .applyInArrow(rerank, from_arrow_schema(_FOUND))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
        .distinct()
    )


def _nearest_in_tile(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest rows for each query in a tile.

    A matrix product selects candidates, with a tolerance for rounding error. Candidates are then
    reranked by distances computed directly from the vector differences.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = rows["vec_id"].to_numpy()
    query_matrix = _to_matrix(queries)
    index_matrix = _to_matrix(rows)
    sq_norms = (query_matrix**2).sum(axis=1)[:, None] + (index_matrix**2).sum(axis=1)
    sq_distances = sq_norms - 2 * query_matrix @ index_matrix.T
    tolerance = 1e-12 * sq_norms
    is_self_match = query_ids[:, None] == vec_ids
    sq_distances[is_self_match] = np.inf
    kth = min(k, len(vec_ids)) - 1
    upper_bound = np.partition(sq_distances + tolerance, kth, axis=1)[:, [kth]]
    query_idx, row_idx = np.nonzero(
        ~(sq_distances - tolerance > upper_bound) & ~is_self_match
    )

    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _TILE_ROWS):
        chunk = slice(start, start + _TILE_ROWS)
        scores[chunk] = np.sqrt(
            ((query_matrix[query_idx[chunk]] - index_matrix[row_idx[chunk]]) ** 2).sum(
                axis=1
            )
        )
    order = np.lexsort((vec_ids[row_idx], scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.table(
        [query_ids[query_idx[top_k]], vec_ids[row_idx[top_k]], scores[top_k]],
        schema=_FOUND,
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(rows["embedding"]).to_numpy()
    return values.astype(np.float64).reshape(len(rows), -1)
