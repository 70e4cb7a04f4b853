import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from eventdock.llm import jaccard
from eventdock.llm.jaccard import (
    SimilarityConfig,
    cluster_near_duplicates,
    find_similar_pairs,
    remove_near_duplicates,
)
from eventdock.llm.prefixes import signatures
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import assert_extra_columns_preserved, documents, make_random_text

# Low limits so that the shingles of a small corpus cover all three frequency classes.
SMALL_CLASS_SIMILARITY = SimilarityConfig(class_limits=(3, 12))


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_similar_pairs(shingle_sets):
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - n
        for (a, b), n in overlaps.items()
    }
    return [
        (*pair, n / union_sizes[pair])
        for pair, n in overlaps.items()
        if 5 * n >= 4 * union_sizes[pair]
    ]


def brute_force_clusters(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, _ in brute_force_similar_pairs(shingle_sets):
        if clusters[a] is not clusters[b]:
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in sorted(shingle_sets)
    ]


def make_borderline_texts():
    """Generate randomly edited text variants with similarities on both sides of the threshold."""
    rng, texts = random.Random(8), []
    for seed, length in enumerate([6, 9, 13, 20, 36, 40, 68, 72, 130, 270]):
        variants = [make_random_text(seed, length).split()]
        for _ in range(rng.choice([3, 10, 30])):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 1 + length // 50)):
                pos = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
                words[pos : pos + rng.randint(0, 1)] = rng.choices(
                    "xy", k=rng.randint(0, 2)
                )
            variants.append(words or ["x"])
        texts += map(" ".join, variants)
    texts += [
        None,
        "",
        " \n",
        "É b",
        "é b",
        "é\tB",
        "é b\xa0",
        "a " * 5,
        "a " * 50,
        "a b",
        "ab",
    ]
    texts += [
        make_random_text("long", 20_000),
        make_random_text("long", 16_001),
        make_random_text("long", 12_700),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_sets_share_signature_with_valid_miss_counts(percent):
    rng = np.random.default_rng(percent)
    threshold = Fraction(percent, 100)
    for _ in range(1500):
        size = int(rng.choice([rng.integers(1, 40), rng.integers(40, 300)]))
        tokens = rng.integers(0, 2**63, size).astype(np.uint64)
        frequencies = rng.choice([1, 2, 5, 50], size, p=rng.dirichlet([0.3] * 4))
        rarest_first = np.argsort(frequencies + rng.choice([0, 100]) * rng.random(size))
        diff_indices = rarest_first[: size * (100 - percent) // 100]
        split = rng.integers(len(diff_indices) + 1)
        signature_maps = []
        for excluded in (diff_indices[:split], diff_indices[split:]):
            indices = np.delete(np.arange(size), excluded)
            result = signatures(
                tokens[indices], frequencies[indices], len(indices), threshold, (2, 5)
            )
            signature_maps.append(dict(zip(*result)))
        x, y = signature_maps
        assert any(
            x[s] <= len(diff_indices) - split and y[s] <= split
            for s in x.keys() & y.keys()
        )


def test_clusters_match_brute_force(spark, either_plan, monkeypatch):
    monkeypatch.setattr("eventdock.llm.profiles.BLOCK_BYTES", 5000)
    monkeypatch.setattr(jaccard, "_TILE_ROWS", 4)
    texts = make_borderline_texts()
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), SMALL_CLASS_SIMILARITY
    )
    assert collect_rows(clusters_df) == brute_force_clusters(dict(enumerate(texts)))


def test_additional_pivots_do_not_change_clusters(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_PAIRS_PER_POSTING", 0)
    texts = make_borderline_texts()
    clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert collect_rows(clusters_df) == brute_force_clusters(dict(enumerate(texts)))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_borderline_texts()
    shingle_sets = [frozenset(shingles(text)) for text in texts]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, texts), SMALL_CLASS_SIMILARITY
    )
    assert collect_rows(members_df) == [
        (n, len(s), shingle_sets.index(s) if s else n)
        for n, s in enumerate(shingle_sets)
    ]
    expected = brute_force_similar_pairs(
        {shingle_sets.index(s): s for s in shingle_sets}
    )
    assert 0.8 in {similarity for _, _, similarity in expected}
    assert_rows_equal(collect_rows(pairs_df), expected)


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    words = make_random_text(0, 120).split()
    pair_counts = []
    original_links = jaccard._SimilarityJoin.links

    def spy_links(similarity_join, postings, spanning):
        probes_df = postings.filter("asks").selectExpr("signature", "doc_id AS other")
        pairs_df = postings.join(probes_df, "signature").select("doc_id", "other")
        pair_counts.append(pairs_df.distinct().count())
        return original_links(similarity_join, postings, spanning)

    monkeypatch.setattr(jaccard._SimilarityJoin, "links", spy_links)
    texts = [
        " ".join([*words[: n % 120], f"w{n}", *words[n % 120 + 1 :]])
        for n in range(1500)
    ]
    clusters_df = cluster_near_duplicates(documents(spark, texts + texts[:1] * 1500))
    assert collect_rows(clusters_df.groupBy("component_id").count()) == [(0, 3000)]
    assert sum(pair_counts) < 10 * len(texts)


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    a = make_random_text("a", 50)
    b = make_random_text("b", 50)
    rows = [
        (3, a),
        (3, a),
        (5, a + " more"),
        (None, a),
        (4, b),
        (4, "zz"),
        (6, None),
        (7, None),
    ]
    ids, texts = zip(*rows)
    docs_df = documents(spark, texts, ids)
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df.select("doc_id", "text")) == [
        (3, a),
        (4, b),
        (6, None),
        (7, None),
    ]
    assert_extra_columns_preserved(deduplicated_df.collect())


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
