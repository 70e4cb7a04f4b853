"""Tests for model accuracy on held-out events and agreement with brute-force results."""

from collections import Counter, defaultdict
from datetime import timedelta
from operator import itemgetter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from eventdock.models import propensity
from eventdock.models.recommendations import PRIOR_PRODUCTS
from eventdock.models.segments import segment
from eventdock.plans import predictions
from eventdock.plans.predictions import TRAIN_UNTIL
from eventdock.sources import datasets
from tests.compare import assert_rows_equal, collect_records, collect_rows
from tests.rows import make_stored_event, make_df, read_dataset, write_datasets


def split_events(data_dir):
    events = read_dataset(data_dir, "stored_events")
    train_events = [row for row in events if row["event_time"] < TRAIN_UNTIL]
    return train_events, [row for row in events if row["event_time"] >= TRAIN_UNTIL]


def products_by_user(events):
    user_products = defaultdict(set)
    for row in events:
        user_products[row["user_id"]].add(row["product_id"])
    return user_products


@pytest.mark.parametrize("data_dir", ["awkward", "crowded"], indirect=True)
def test_views_are_labelled_converted_if_purchased_within_30_minutes(spark, data_dir):
    events = read_dataset(data_dir, "stored_events")
    get_join_key = itemgetter("user_id", "session_id", "product_id")
    purchase_times = defaultdict(set)
    for row in events:
        if row["event_type"] == "purchase":
            purchase_times[get_join_key(row)].add(row["event_time"])

    def is_converted(view):
        delays = (
            time - view["event_time"] for time in purchase_times[get_join_key(view)]
        )
        return any(timedelta() <= delay <= timedelta(minutes=30) for delay in delays)

    expected = [
        (row["event_id"], is_converted(row))
        for row in events
        if row["event_type"] == "view"
    ]
    labelled_df = propensity.label_views(datasets.stored_events(spark, data_dir))
    assert_rows_equal(
        collect_rows(labelled_df.selectExpr("event_id", "converted")), expected
    )


def test_propensity_auc_and_calibration_on_holdout_views(spark, large_dir):
    scored_pdf = predictions.purchase_propensity(spark, large_dir).toArrow().to_pandas()
    assert len(scored_pdf) == sum(
        row["event_type"] == "view" for row in split_events(large_dir)[1]
    )
    positive_ranks = scored_pdf.probability.rank()[scored_pdf.converted]
    n_positives = scored_pdf.converted.sum()
    roc_auc = (positive_ranks.mean() - (n_positives + 1) / 2) / (
        len(scored_pdf) - n_positives
    )
    assert roc_auc >= 0.64
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.converted.mean(), abs=0.02
    )


def test_holdout_events_do_not_leak_into_saved_model(spark, awkward_dir, tmp_path):
    train_events, holdout_events = split_events(awkward_dir)
    model_dir = str(tmp_path / "model")
    predictions.purchase_propensity(
        spark, write_datasets(tmp_path, stored_events=train_events), model_dir=model_dir
    )
    views_df = make_df(
        spark,
        "stored_events",
        [row for row in holdout_events if row["event_type"] == "view"],
    )
    expected_df = propensity.score(PipelineModel.load(model_dir), views_df)
    result_df = predictions.purchase_propensity(spark, awkward_dir).drop("converted")
    assert_rows_equal(
        collect_rows(result_df),
        collect_rows(expected_df.selectExpr("event_id", "probability")),
    )


def test_propensity_without_training_data(spark, tmp_path):
    data_dir = write_datasets(tmp_path, stored_events=[make_stored_event("first ever")])
    scored_df = predictions.purchase_propensity(spark, data_dir)
    assert_rows_equal(collect_rows(scored_df), [("first ever", False, 0.5)])


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    events, _ = split_events(data_dir)
    interaction_categories = defaultdict(set)
    for row in events:
        interaction_categories[row["user_id"], row["product_id"]].add(
            row["category"].strip(" ").lower()
        )
    category_votes = defaultdict(Counter)
    for (_, product), names in interaction_categories.items():
        category_votes[product][min(names)] += 1
    product_category = {
        p: min(votes, key=lambda name: (-votes[name], name))
        for p, votes in category_votes.items()
    }
    user_counts = {product: votes.total() for product, votes in category_votes.items()}
    category_counts = Counter(
        product_category[product] for _, product in interaction_categories
    )

    expected = []
    for user, seen_products in products_by_user(events).items():
        category_affinity = Counter(
            product_category[product] for product in seen_products
        )
        scores = {
            p: category_affinity[product_category[p]]
            * (n / category_counts[product_category[p]])
            + PRIOR_PRODUCTS * (n / len(interaction_categories))
            for p, n in user_counts.items()
            if p not in seen_products
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :5
        ]
        total_weight = len(seen_products) + PRIOR_PRODUCTS
        expected += [
            (user, rank, p, scores[p] / total_weight)
            for rank, p in enumerate(top_products, 1)
        ]
    assert_rows_equal(
        collect_rows(predictions.recommend_products(spark, data_dir)), expected
    )


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    train_products, holdout_products = map(products_by_user, split_events(large_dir))
    user_counts = Counter(
        product for products in train_products.values() for product in products
    )
    popularity_ranking = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    recommendations = products_by_user(
        collect_records(predictions.recommend_products(spark, large_dir))
    )
    hits = baseline_hits = 0
    for user, products in train_products.items():
        hits += bool(recommendations[user] & holdout_products[user])
        baseline_hits += bool(
            set([p for p in popularity_ranking if p not in products][:5])
            & holdout_products[user]
        )
    assert hits > 1.2 * baseline_hits


def test_segments_have_low_within_cluster_variance(spark, large_dir):
    users_pdf = pd.DataFrame(
        collect_records(predictions.segment_users(spark, large_dir))
    )
    log_features = np.log1p(
        users_pdf[["views", "purchases", "active_days", "revenue"]].astype(float)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(users_pdf.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[users_pdf.index, users_pdf.segment].sum()
        <= 0.3 * (scaled_features**2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    "users, segments", [([1], 1), ([1, 2, 3], 1), ([1, 2, 3, 3], 2)]
)
def test_users_with_identical_features_share_a_segment(spark, users, segments):
    result = collect_records(
        segment(
            make_df(
                spark, "stored_events", [make_stored_event(user_id=n) for n in users]
            )
        )
    )
    assert len({row["segment"] for row in result}) == segments
