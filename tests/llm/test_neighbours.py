import numpy as np
import pyarrow as pa
import pytest

from eventdock.llm import neighbours
from eventdock.llm.cross_polytope import CrossPolytopeHasher, hadamard_transform
from eventdock.llm.neighbours import (
    SearchSettings,
    exact_neighbours,
    nearest_neighbours,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import table


def make_embeddings_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return table(
        spark, vec_id=ids, embedding=pa.array(list(vectors), pa.list_(pa.float32()))
    )


def brute_force_knn(vectors, query_ids, k=10):
    vectors = np.array(vectors, np.float32).astype(np.float64)
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest_ids = [
            n for n in np.argsort(distances, kind="stable").tolist() if n != query_id
        ][:k]
        yield from (
            (query_id, rank, n, float(distances[n]))
            for rank, n in enumerate(nearest_ids, 1)
        )


def recall(actual, expected):
    true_scores = {(query_id, n): score for query_id, _, n, score in expected}
    hits = [
        (score, true_scores[q, n]) for q, _, n, score in actual if (q, n) in true_scores
    ]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        score == pytest.approx(true_score, abs=1e-12) for score, true_score in hits
    )
    return len(hits) / len(expected)


def test_fast_transform_matches_hadamard_matrix():
    signs = [[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)]
    assert np.allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


def test_probes_start_at_query_bucket_are_scale_invariant_and_cover_all_buckets():
    hasher = CrossPolytopeHasher(8, 6, 3)
    vectors = np.random.default_rng(0).normal(size=(20, 7))
    probes = hasher.probes(vectors, 64)
    assert (probes[:, :, :1] == hasher.probes(3 * vectors, 1)).all()
    assert (probes[:, :, :9] == hasher.probes(vectors, 9)).all()
    assert (np.sort(probes) == np.arange(64)).all()


def test_clustered_vectors_need_few_probes_despite_many_duplicates(spark, monkeypatch):
    rng = np.random.default_rng(1)
    probe_counts = []
    original_probes_needed = neighbours._probes_needed
    vectors = rng.normal(size=(60, 24)).repeat(30, axis=0) + 0.15 * rng.normal(
        size=(1800, 24)
    )
    vectors = rng.permutation(
        np.concatenate([vectors, vectors[:1].repeat(900, axis=0)])
    )

    def spy_probes_needed(*args):
        probe_counts.append(original_probes_needed(*args))
        return probe_counts[-1]

    monkeypatch.setattr(neighbours, "_probes_needed", spy_probes_needed)
    embeddings_df = make_embeddings_df(spark, vectors)
    settings = SearchSettings(trial_queries=20)
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), 10, settings
    )
    assert (
        recall(
            collect_rows(neighbours_df),
            list(brute_force_knn(vectors, range(0, 2700, 20))),
        )
        >= 0.95
    )
    assert probe_counts[0] <= 2


def test_exact_search_breaks_ties_by_id_across_tiles(
    spark, monkeypatch, nothing_broadcast
):
    monkeypatch.setattr(neighbours, "_TILE_ROWS", 16)
    vectors = np.random.default_rng(2).integers(1, 4, (150, 3)) + 1e6
    embeddings_df = make_embeddings_df(spark, vectors)
    neighbours_df = exact_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 3 = 0")
    )
    assert_rows_equal(
        collect_rows(neighbours_df), list(brute_force_knn(vectors, range(0, 150, 3)))
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    vectors = [[1, 0], [1, 0], [-2, 4], [1, 0], [1, 0, 0], [1, 0], *invalid_vectors]
    embeddings_df = make_embeddings_df(
        spark, vectors, [0, 0, 1, 2, 3, None, *range(4, 10)]
    )
    assert collect_rows(nearest_neighbours(embeddings_df, embeddings_df)) == [
        *((0, 1, 2, 0.0), (0, 2, 1, 5.0)),
        *((1, 1, 0, 5.0), (1, 2, 2, 5.0)),
        *((2, 1, 0, 0.0), (2, 2, 1, 5.0)),
    ]


def test_empty_input(spark):
    assert nearest_neighbours(
        make_embeddings_df(spark, []), make_embeddings_df(spark, [])
    ).isEmpty()
