"""Verify candidate pairs within a tile of documents without materializing them as rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LINK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("a", "b", "a_group", "b_group"), pa.int64()),
        "jaccard": pa.float64(),
    }
)


def meets_jaccard_threshold(overlap, size, other_size, threshold_pct: int):
    """Check whether Jaccard similarity meets the threshold. Accepts scalars, arrays or columns."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


def find_links_in_tile(tile: pa.Table, threshold_pct: int, spanning: bool) -> pa.Table:
    """Return links from query rows (``asks`` is true) to similar index rows in other groups.

    Each row has ``doc_id``, ``group``, ``size``, packed ``shingles``, and sorted ``signatures``
    with their ``misses``. If ``spanning``, links between already connected groups are skipped.
    """
    links, parents = [], {}

    def find_root(group: int) -> int:
        while (parent := parents.get(group, group)) != group:
            parents[group] = group = parents.get(parent, parent)
        return group

    for link in _iter_links(
        tile.filter(tile["asks"]), tile.filter(pc.invert(tile["asks"])), threshold_pct
    ):
        min_root, max_root = sorted(map(find_root, link[2:4]))
        if min_root != max_root or not spanning:
            parents[max_root] = min_root
            links.append(dict(zip(LINK_SCHEMA.names, link)))
    return pa.Table.from_pylist(links, LINK_SCHEMA)


def _iter_links(
    query_rows: pa.Table, index_rows: pa.Table, threshold_pct: int
) -> Iterator[tuple]:
    if not index_rows:
        return
    ids, groups, sizes = (
        index_rows[name].to_numpy() for name in ("doc_id", "group", "size")
    )
    doc_shingles = [
        np.frombuffer(packed.as_buffer(), np.uint64)
        for packed in index_rows["shingles"]
    ]
    doc_indices = pc.list_parent_indices(
        index_rows["signatures"].combine_chunks()
    ).to_numpy()
    signatures, misses = (
        pc.list_flatten(index_rows[name]).to_numpy()
        for name in ("signatures", "misses")
    )

    for query in query_rows.to_pylist():
        query_shingles = np.frombuffer(query["shingles"], np.uint64)
        size = query["size"]
        positions, is_match = _search_sorted(np.array(query["signatures"]), signatures)
        max_overlaps = np.minimum(
            size - np.array(query["misses"])[positions], sizes[doc_indices] - misses
        )
        is_candidate = is_match & meets_jaccard_threshold(
            max_overlaps, size, sizes[doc_indices], threshold_pct
        )
        candidates = np.unique(
            doc_indices[is_candidate & (groups[doc_indices] != query["group"])]
        )
        if not len(candidates):
            continue
        _, is_shared = _search_sorted(
            query_shingles, np.concatenate([doc_shingles[i] for i in candidates])
        )
        starts = np.cumsum(sizes[candidates]) - sizes[candidates]
        overlaps = np.add.reduceat(is_shared, starts, dtype=np.int64)
        is_similar = meets_jaccard_threshold(
            overlaps, size, sizes[candidates], threshold_pct
        )
        for i, overlap in zip(candidates[is_similar], overlaps[is_similar]):
            jaccard = overlap / (size + sizes[i] - overlap)
            yield query["doc_id"], ids[i], query["group"], groups[i], jaccard


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.searchsorted(sorted_array, values).clip(max=len(sorted_array) - 1)
    return positions, sorted_array[positions] == values
