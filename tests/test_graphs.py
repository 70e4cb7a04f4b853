"""Tests comparing graph algorithms and graph-based reports with brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from eventdock.operators.graph import connected_components, page_rank
from eventdock.plans.journeys import product_navigation_rank
from eventdock.reports.baskets import find_copurchased_products
from eventdock.reports.journeys import linked_users
from tests.compare import assert_rows_equal, collect_rows
from tests.rows import make_stored_event, make_df, read_dataset


def brute_force_rank(nodes, weights, iterations):
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(-50, 150), 200)
    edges = [*pairwise(chain), *((500, leaf) for leaf in range(400, 480))]
    edges += [(700, 701), (701, 702), (702, 700), (701, 700), (800, 800)]
    edges_df = make_df(
        spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in edges]
    )
    expected_roots = {node: -50 for node in chain} | {
        node: 400 for node in [*range(400, 480), 500]
    }
    expected_roots |= {700: 700, 701: 700, 702: 700}
    assert collect_rows(connected_components(edges_df)) == sorted(
        expected_roots.items()
    )


def test_page_rank_with_dangling_and_isolated_nodes(spark):
    weights = {(0, 1): 3, (0, 2): 1, (1, 2): 1, (2, 0): 1, (2, 3): 5}
    edges = [{"source": a, "target": b, "weight": n} for (a, b), n in weights.items()]
    scores_df = page_rank(
        spark.range(5).toDF("node"),
        make_df(spark, "source bigint, target bigint, weight bigint", edges),
        iterations=7,
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        brute_force_rank(range(5), weights, 7)
    )


@pytest.mark.parametrize(
    "data_dir", ["sample", "awkward", "crowded", "empty"], indirect=True
)
def test_navigation_rank_matches_brute_force(spark, data_dir):
    events = read_dataset(data_dir, "stored_events")
    sessions = defaultdict(list)
    for row in sorted(events, key=lambda row: (row["event_time"], row["event_id"])):
        sessions[row["session_id"]].append(row["product_id"])
    sessions.pop("unknown", None)
    weights = Counter(
        (a, b) for path in sessions.values() for a, b in pairwise(path) if a != b
    )
    scores = brute_force_rank({row["product_id"] for row in events}, weights, 20)
    expected = [
        (
            product,
            sum(n for (_, target), n in weights.items() if target == product),
            score,
        )
        for product, score in scores.items()
    ]
    assert_rows_equal(collect_rows(product_navigation_rank(spark, data_dir)), expected)


def test_users_above_max_links_are_flagged_as_shared_and_not_linked(spark):
    users_by_session = {
        "at the limit": [1, 2, 3],
        "above it": [10, 11, 12, 13],
        "cut off": [13, 14],
        "hub 1": [20, 21],
        "hub 2": [20, 22],
        "hub 3": [20, 23],
        "beside the hub": [22, 23],
        "same two again": [23, 22],
        "unknown": [1, 30, 31],
    }
    rows = [
        make_stored_event(session_id=session_id, user_id=user)
        for session_id, users in users_by_session.items()
        for user in users
    ]
    result = collect_rows(
        linked_users(make_df(spark, "stored_events", rows), max_links=2)
    )
    assert {row[0]: row[1:] for row in result} == {
        **{user: (False, 1, 3) for user in (1, 2, 3)},
        **{user: (True, user, 1) for user in (10, 11, 12, 13, 20)},
        **{user: (False, user, 1) for user in (14, 21, 30, 31)},
        **{user: (False, 22, 2) for user in (22, 23)},
    }


def test_copurchase_pairs_are_exact_when_baskets_are_chunked(spark):
    rng = random.Random(5)
    baskets = [
        sorted(rng.sample(range(60), size))
        for size in (60, 45, 45, 30, *[1, 2, 3, 4] * 15)
    ]
    rows = [
        make_stored_event(
            event_type="purchase",
            user_id=n % 2,
            session_id=str(n // 2),
            product_id=product,
        )
        for n, basket in enumerate(baskets)
        for product in basket * 2
    ]
    product_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            n,
            product_counts[a],
            product_counts[b],
            n * len(baskets) / (product_counts[a] * product_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]
    assert_rows_equal(
        collect_rows(
            find_copurchased_products(make_df(spark, "stored_events", rows), 8)
        ),
        expected,
    )


def test_single_large_basket_does_not_cause_pair_explosion(spark):
    large_basket_df = spark.range(200_000).selectExpr(
        "id AS product_id", "'huge' AS session_id"
    )
    small_basket_df = spark.range(2).selectExpr(
        "id AS product_id", "'small' AS session_id"
    )
    purchases_df = large_basket_df.union(small_basket_df).selectExpr(
        "*", "1L AS user_id", "'purchase' AS event_type"
    )
    assert collect_rows(find_copurchased_products(purchases_df)) == [
        (0, 1, 2, 2, 2, 1.0)
    ]
