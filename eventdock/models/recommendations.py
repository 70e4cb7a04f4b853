"""Recommend products that a user has not interacted with yet.

The model assumes that a user picks a category by preference, then a product within it by
popularity. Preferences are the user's category distribution, smoothed toward the global one when
their history is sparse. A product's score is the resulting probability.

Within a category, the product ranking is therefore the same for all users. Candidates can be
limited to its top K plus the number of products the user has already seen, which gives the same
result as scoring every user against the whole catalog.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from eventdock.functions.measures import normalized_category
from eventdock.operators.ordered import Ordering, numbered
from eventdock.operators.skew import lookup_join, with_group_totals
from eventdock.workspace import truncate_lineage

# Smoothing strength: the global category prior counts as this many products in a user's history.
PRIOR_PRODUCTS = 8

# Each product is ranked within its category and globally. The global ranking supplies candidates
# from categories that a user has never interacted with.
_ALL_CATEGORIES = "*"


def recommend(events: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each user's ``top_k`` unseen products, among the users and products in ``events``."""
    pair_keys = ["user_id", "product_id"]
    interactions = truncate_lineage(
        events.groupBy(*pair_keys).agg(F.min(normalized_category()).alias("category"))
    )
    rankings = truncate_lineage(_rank_products_by_popularity(interactions))

    user_window = Window.partitionBy("user_id")
    candidate_ranks = sequence(lit(1), col("seen_here") + top_k)
    candidates = (
        lookup_join(interactions, rankings, ["product_id"], "user_id")
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("seen_here"))
        .withColumn("seen_in_all", F.max("seen_here").over(user_window))
        .withColumn("position", explode(candidate_ranks))
    )
    return (
        lookup_join(candidates, rankings, ["shelf", "position"], "user_id")
        .groupBy(*pair_keys)
        .agg(F.max(_probability(interactions.count())).alias("score"))
        .join(interactions, pair_keys, "left_anti")
        .withColumn(
            "place", row_number().over(user_window.orderBy(desc("score"), "product_id"))
        )
        .filter(col("place") <= top_k)
        .select("user_id", "place", "product_id", "score")
    )


def _rank_products_by_popularity(interactions: DataFrame) -> DataFrame:
    """Rank products by their number of ``users``, per category and globally, as ``position``."""
    most_common_category = min_by("category", struct(-col("count"), "category"))
    ranking_groups = array(concat(lit("/"), "category"), lit(_ALL_CATEGORIES))
    popularity = truncate_lineage(
        interactions.groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(most_common_category.alias("category"), F.sum("count").alias("users"))
        .select("product_id", "users", explode(ranking_groups).alias("shelf"))
    )
    by_popularity = Ordering(
        ["shelf"], ["fewer_users", "product_id"], col("fewer_users")
    )
    return (
        with_group_totals(
            popularity, ["shelf"], "product_id", shelf_users=F.sum("users")
        )
        .withColumn("fewer_users", -col("users"))
        .transform(numbered, by_popularity, "position")
    )


def _probability(n_interactions: int) -> Column:
    weighted_popularity = col("seen_here") * (col("users") / col("shelf_users"))
    preference_score = when(
        col("shelf") != _ALL_CATEGORIES, weighted_popularity
    ).otherwise(0)
    prior_score = PRIOR_PRODUCTS * try_divide("users", lit(n_interactions))
    return (preference_score + prior_score) / (col("seen_in_all") + PRIOR_PRODUCTS)
