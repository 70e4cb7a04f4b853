"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering.

Documents with identical shingle sets are deduplicated to one representative before the join. Two
representatives form a candidate pair if they share a signature (see :mod:`.prefixes`), and each
candidate pair is verified against the full shingle sets. Shingles are compared as 64-bit hashes.
"""

from fractions import Fraction
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from eventdock.llm.batches import converted
from eventdock.llm.expressions import null_to_empty, unique_column_name
from eventdock.llm.overlaps import (
    LINK_SCHEMA,
    meets_jaccard_threshold,
    find_links_in_tile,
)
from eventdock.llm.prefixes import CLASS_LIMITS
from eventdock.llm.profiles import profiles
from eventdock.llm.shingles import SHINGLE_WORDS, shingle_sets
from eventdock.llm.tables import (
    TILE_KEYS,
    broadcast_if_small,
    broadcast_or_salted_join,
    stored,
    assign_tiles,
)
from eventdock.operators.graph import connected_components

# Target size for each side of a tile: a row count, or a shingle count for long documents.
_TILE_ROWS = 256
_TILE_SHINGLES = 1_000_000

# Pivot rounds continue while they halve the remaining pairs, down to this many pairs per posting.
_PAIRS_PER_POSTING = 4 * _TILE_ROWS


class SimilarityConfig(NamedTuple):
    """Settings that determine when two documents are near-duplicates.

    Attributes:
        percent: Minimum Jaccard similarity of the shingle sets, as a percentage from 50 to 100.
        width: Number of words per shingle.
        class_limits: Frequency thresholds above which shingles are indexed in pairs and in triples.
            These only affect performance, never the result.
    """

    percent: int = 80
    width: int = SHINGLE_WORDS
    class_limits: tuple[int, int] = CLASS_LIMITS


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives and the document-to-representative mapping.

    The first DataFrame has columns ``a``, ``b`` and ``jaccard``. The second has ``doc_id``,
    ``n_shingles`` and ``representative``, the smallest ID with the same shingle set.

    A cluster of n near-duplicates produces about n * n pairs; :func:`cluster_near_duplicates`
    avoids enumerating them. Edge cases are handled the same way in both functions.
    """
    similarity_join = _SimilarityJoin(docs, similarity)
    postings = similarity_join.in_blocks(similarity_join.postings).withColumn(
        "asks", lit(True)
    )
    pairs = similarity_join.links(postings, spanning=False).where("a < b")
    return pairs.select("a", "b", "jaccard").distinct(), similarity_join.members.drop(
        "fingerprint"
    )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a cluster of near-duplicates.

    Reads ``doc_id`` and ``text``, ignoring other columns. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ID in the document's connected component.

    Documents that share a signature are first compared with a single pivot among them, which merges
    a cluster of near-duplicates in linear time. Only cross-cluster candidate pairs are compared
    after that. All of them are checked, so the result equals the connected components of the full
    similarity graph.

    Edge cases:
        - A document whose text is null or has no words has no shingles and forms a singleton.
        - Texts are never truncated, and the similarity threshold is inclusive.
        - Every input row is returned, and repeated rows are treated as exact duplicates.
        - Different texts with the same ID may have their clusters merged.
        - A row with a null ID only matches rows with an identical shingle set, and otherwise gets
          a null ``component_id``.
        - Empty input produces empty output.
    """
    similarity_join = _SimilarityJoin(docs, similarity)
    postings = similarity_join.postings
    members = similarity_join.members.withColumnRenamed("representative", "group")

    def find_group_roots(blocked_postings: DataFrame) -> DataFrame:
        edges = (
            similarity_join.links(blocked_postings, spanning=True)
            .select("a_group", "b_group")
            .toDF("a", "b")
        )
        return stored(connected_components(edges).toDF("group", "root"), "groups")

    prev_n_pairs = inf
    while True:
        postings = _pair_with_pivots(postings)
        roots = find_group_roots(postings)
        members = _relabel_groups(members, roots)
        postings = _filter_multi_group_postings(
            _relabel_groups(postings.where("NOT asks"), roots)
        )
        n_postings, n_pairs = postings.agg(count("*"), F.sum("n_outsiders")).first()
        if (
            not n_postings
            or not _PAIRS_PER_POSTING * n_postings < n_pairs <= prev_n_pairs / 2
        ):
            break
        prev_n_pairs = n_pairs
    if n_postings:
        postings = postings.withColumn("asks", col("group") != col("largest"))
        members = _relabel_groups(
            members, find_group_roots(similarity_join.in_blocks(postings))
        )
    return members.select("doc_id", "n_shingles", col("group").alias("component_id"))


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster from :func:`cluster_near_duplicates`.

    All columns are preserved. Ties on ID are broken by the lexicographically smallest text. Rows
    with a null ID are dropped.
    """
    is_duplicate = bool_and(col("doc_id") != col("component_id"))
    flagged_ids = (
        cluster_near_duplicates(docs, similarity)
        .groupBy("doc_id")
        .agg(is_duplicate.alias("is_copy"), (count("*") > 1).alias("is_repeated"))
        .where("is_copy OR is_repeated")
    )
    flagged_ids = stored(flagged_ids, "copies")
    join_key = unique_column_name(docs, "listed")

    def filter_docs_by_id(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select(col("doc_id").alias(join_key)))
        return docs.join(ids, col("doc_id") == col(join_key), how)

    unique_docs = filter_docs_by_id(flagged_ids, "anti").where(isnotnull("doc_id"))
    repeated_ids = flagged_ids.where("NOT is_copy")
    if repeated_ids.isEmpty():
        return unique_docs
    min_text_row = min_by(struct("*"), null_to_empty("text")).alias("row")
    return unique_docs.union(
        filter_docs_by_id(repeated_ids, "semi")
        .groupBy("doc_id")
        .agg(min_text_row)
        .select("row.*")
    )


class _SimilarityJoin:
    """Inverted index over a corpus, used to generate and verify candidate pairs.

    Attributes:
        members: Mapping from each document to its representative.
        postings: Index entries for signatures shared by multiple documents.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        if not 50 <= similarity.percent <= 100:
            raise ValueError("The threshold must be from 50 to 100 percent")
        self._percent = similarity.percent
        width = similarity.width
        texts = docs.select(
            col("doc_id").cast("long"), null_to_empty("text").alias("text")
        )
        threshold = Fraction(self._percent, 100)
        doc_profiles = stored(
            profiles(texts, threshold, width, similarity.class_limits), "profiles"
        )

        self.members = stored(_assign_representatives(doc_profiles), "members")
        postings = stored(self._shared_postings(doc_profiles), "postings")
        self.postings = postings.withColumn("group", col("doc_id"))

        def serialize_shingle_sets(text_batch: pa.Array) -> list[bytes]:
            return [hashes.tobytes() for hashes in shingle_sets(text_batch, width)]

        candidate_ids = stored(self.postings.select("doc_id").distinct(), "candidates")
        texts = texts.join(
            broadcast_if_small(candidate_ids), "doc_id", "semi"
        ).distinct()
        shingles = converted(col("text"), lambda: serialize_shingle_sets, pa.binary())
        doc_shingles = stored(
            texts.select("doc_id", shingles.alias("shingles")), "sets"
        )
        self._sets = doc_shingles.withColumn(
            "size", (length("shingles") / 8).cast("long")
        )

    def in_blocks(self, postings: DataFrame) -> DataFrame:
        """Assign postings to blocks, dropping those with no candidate of a compatible set size."""
        agg_exprs = F.min("doc_id").alias("block"), collect_set("size").alias("sizes")
        blocks = stored(postings.groupBy("signature").agg(*agg_exprs), "blocks")
        size = col("size")
        max_overlap = col("size") - col("misses")
        has_compatible_size = exists(
            "sizes",
            lambda n: meets_jaccard_threshold(
                least(max_overlap, n), size, n, self._percent
            ),
        )
        return broadcast_or_salted_join(
            postings, blocks, ["signature"], "doc_id"
        ).where(has_compatible_size)

    def links(self, postings: DataFrame, spanning: bool) -> DataFrame:
        """Verify each probe posting (``asks`` is true) against the others with the same signature.

        Signatures in the same ``block`` are verified together, so a document's shingle set is
        shuffled once for all of them. Large blocks are split into tiles.
        """
        percent = self._percent

        def verify_tile(tile: pa.Table) -> pa.Table:
            return find_links_in_tile(tile, percent, spanning)

        doc_signatures = sort_array(collect_set(struct("signature", "misses"))).alias(
            "own"
        )
        block_rows = (
            postings.groupBy("block", "doc_id", "group", "size")
            .agg(bool_or("asks").alias("asks"), doc_signatures)
            .withColumns(
                {"signatures": col("own.signature"), "misses": col("own.misses")}
            )
        )
        block_rows = stored(block_rows.drop("own"), "block_rows")
        size_fraction = least(col("size") / _TILE_SHINGLES, lit(1))
        tile_fraction = greatest(size_fraction, lit(1 / _TILE_ROWS))
        join_sides = block_rows.where("asks"), block_rows.withColumn("asks", lit(False))
        probe_side, build_side = assign_tiles(
            *join_sides, ["block"], "doc_id", tile_fraction
        )
        return (
            probe_side.unionByName(build_side)
            .join(self._sets, ["doc_id", "size"])
            .groupBy("block", *TILE_KEYS)
            .applyInArrow(verify_tile, from_arrow_schema(LINK_SCHEMA))
        )

    def _shared_postings(self, doc_profiles: DataFrame) -> DataFrame:
        duplicates = self.members.where(col("doc_id") != col("representative"))
        duplicates = broadcast_if_small(duplicates.select("doc_id", "fingerprint"))
        postings = (
            doc_profiles.where(isnotnull("signatures") & isnotnull("doc_id"))
            .join(duplicates, ["doc_id", "fingerprint"], "anti")
            .select("doc_id", "n_shingles", inline(arrays_zip("signatures", "misses")))
            .toDF("doc_id", "size", "signature", "misses")
        )
        shared_signatures = (
            postings.groupBy("signature")
            .agg(
                F.min("size").alias("least"),
                (F.min("doc_id") < F.max("doc_id")).alias("several"),
            )
            .where("several")
        )
        size = col("size")
        return (
            broadcast_or_salted_join(
                postings,
                stored(shared_signatures.drop("several"), "signatures"),
                ["signature"],
                "doc_id",
            )
            .where(
                meets_jaccard_threshold(
                    size - col("misses"), size, col("least"), self._percent
                )
            )
            .drop("least")
        )


def _assign_representatives(doc_profiles: DataFrame) -> DataFrame:
    members = doc_profiles.select("doc_id", "n_shingles", "fingerprint")
    duplicate_groups = (
        members.where(isnotnull("fingerprint"))
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("representative"), count("*").alias("n"))
        .where(col("n") > 1)
    )
    members = broadcast_or_salted_join(
        members,
        stored(duplicate_groups.drop("n"), "copies"),
        ["fingerprint"],
        "doc_id",
        "left",
    )
    return members.withColumn("representative", coalesce("representative", "doc_id"))


def _pair_with_pivots(postings: DataFrame) -> DataFrame:
    """Select a pivot document for each signature and use it as the block key and probe.

    The pivot is the document with the fewest rarer shingles, as it is the most likely to be similar
    to the others.
    """
    pivot = min_by("doc_id", struct("misses", "doc_id")).alias("block")
    pivots = stored(postings.groupBy("signature").agg(pivot), "pivots")
    blocked_postings = broadcast_or_salted_join(
        postings, pivots, ["signature"], "doc_id"
    )
    return blocked_postings.withColumn("asks", col("doc_id") == col("block"))


def _relabel_groups(rows: DataFrame, roots: DataFrame) -> DataFrame:
    rows = broadcast_or_salted_join(rows, roots, ["group"], "doc_id", "left")
    return rows.withColumn("group", coalesce("root", "group")).drop("root")


def _filter_multi_group_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose signature spans multiple groups.

    Adds ``largest``, the signature's largest group, and ``n_outsiders``, the number of its postings
    outside that group.
    """
    postings = postings.select("signature", "doc_id", "group", "size", "misses")
    largest_group = max_by("group", "count").alias("largest")
    multi_group_signatures = (
        postings.groupBy("signature", "group")
        .count()
        .groupBy("signature")
        .agg(largest_group, (F.sum("count") - F.max("count")).alias("n_outsiders"))
        .where(col("n_outsiders") > 0)
    )
    return stored(
        broadcast_or_salted_join(
            postings, stored(multi_group_signatures, "divided"), ["signature"], "doc_id"
        ),
        "postings",
    )
