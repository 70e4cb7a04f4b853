"""User journey reports. No stage shuffles all events of a hot user or session key to one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
    lit,
    try_divide,
    when,
)

from eventdock.functions.measures import (
    has_session,
    is_purchase,
    is_view,
    purchases,
    revenue,
)
from eventdock.functions.times import DAY, seconds_between, add_seconds, utc_week
from eventdock.operators.combining import merge_summaries
from eventdock.operators.graph import connected_components, page_rank
from eventdock.operators.ordered import assign_balanced_blocks, numbered, with_previous
from eventdock.operators.skew import (
    has_hot_key,
    lookup_join,
    prefilter_groups,
    with_group_totals,
)
from eventdock.operators.visits import (
    aggregate_by_slot,
    with_time_slot,
    assign_visit_start,
)
from eventdock.workspace import truncate_lineage

ATTRIBUTION_SECONDS = 7 * DAY
MAX_PERSONAL_LINKS = 10
RANK_ITERATIONS = 20

_EVENT_ORDER_COLUMNS = ("event_time", "event_id")


def number_user_events(events: DataFrame) -> DataFrame:
    """Number each user's events in time order as ``event_no``."""
    events, ordering = assign_balanced_blocks(events, ["user_id"], _EVENT_ORDER_COLUMNS)
    return numbered(events, ordering, "event_no").drop("block")


def compute_conversion_funnel(events: DataFrame) -> DataFrame:
    """Compute viewers, buyers, conversions and average time to purchase for each product.

    The first view and the first and last purchase resolve nearly every user-product pair. Purchases
    are rescanned only where the user bought both before and after their first view.
    """
    pair_keys = ["product_id", "user_id"]
    viewed_at = when(is_view(), col("event_time"))
    purchased_at = when(is_purchase(), col("event_time"))
    pairs = truncate_lineage(
        events.groupBy(*pair_keys).agg(
            F.min(viewed_at).alias("first_view"),
            F.min(purchased_at).alias("first_purchase"),
            F.max(purchased_at).alias("last_purchase"),
        )
    )
    viewed_first = col("first_view") <= col("first_purchase")
    unresolved_pairs = pairs.filter(
        ~viewed_first & (col("first_view") <= col("last_purchase"))
    )
    repeat_purchases = (
        lookup_join(
            events.filter(is_purchase()), unresolved_pairs, pair_keys, "event_id"
        )
        .filter(col("event_time") >= col("first_view"))
        .groupBy(*pair_keys)
        .agg(F.min(seconds_between("first_view", "event_time")).alias("wait"))
    )
    seconds_to_purchase = when(
        viewed_first, seconds_between("first_view", "first_purchase")
    )
    return (
        pairs.withColumn("wait", seconds_to_purchase)
        .unionByName(repeat_purchases, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            count("first_view").alias("viewers"),
            count("first_purchase").alias("buyers"),
            count("wait").alias("converted"),
            try_divide(count("wait"), count("first_view")).alias("conversion_rate"),
            avg("wait").alias("avg_seconds_to_buy"),
        )
    )


def visits(events: DataFrame) -> DataFrame:
    """Sessionize each user's events into visits by inactivity gap rather than by session ID.

    Most users' events are sorted directly. Hot keys are pre-aggregated by time slot first.
    """
    is_hot = has_hot_key(events, ["user_id"])
    regular = events.filter(~is_hot)
    skewed = events.filter(is_hot)
    slots = assign_visit_start(aggregate_by_slot(skewed))
    skewed_visits = lookup_join(
        with_time_slot(skewed), slots, ["user_id", "slot"], "event_id"
    )
    return _aggregate_visits(
        assign_visit_start(regular, "event_time", "event_time")
    ).unionByName(_aggregate_visits(skewed_visits))


def attribute_purchases(
    events: DataFrame, lookback_sec: int = ATTRIBUTION_SECONDS
) -> DataFrame:
    """Attribute each purchase to the buyer's latest view of the product in the lookback window.

    Views and purchases are ordered together and the latest view is forward-filled, so each
    purchase is compared with at most one view.
    """
    interactions = events.filter(is_view() | is_purchase()).select(
        "user_id",
        "product_id",
        "event_time",
        is_purchase().alias("bought"),
        "event_id",
        "price",
    )
    interactions, ordering = assign_balanced_blocks(
        interactions, ["user_id", "product_id"], ["event_time", "bought", "event_id"]
    )
    is_recent = col("previous.event_time") >= add_seconds("event_time", -lookback_sec)
    return (
        with_previous(interactions, ordering, "price", where=~col("bought"))
        .filter("bought")
        .withColumn("view", when(is_recent, col("previous")))
        .select(
            col("event_id").alias("purchase_id"),
            "user_id",
            "product_id",
            col("view.event_id").alias("view_id"),
            seconds_between("view.event_time", "event_time").alias("gap_sec"),
            (col("price") - col("view.price")).alias("price_change"),
        )
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute active users, buyers and retention by week for each weekly cohort of new users."""
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        events.groupBy("user_id", utc_week("event_time").alias("week"))
        .agg(bool_or(is_purchase()).alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("active_users"), count_if("bought").alias("buying_users"))
        .select(
            "cohort_week",
            "weeks_later",
            cohort_users.alias("cohort_users"),
            "active_users",
            "buying_users",
            (col("active_users") / cohort_users).alias("retention"),
        )
    )


def linked_users(events: DataFrame, max_links: int = MAX_PERSONAL_LINKS) -> DataFrame:
    """Group users into connected components based on shared sessions.

    An account linked to more than ``max_links`` others is a shared login, so its edges are dropped.
    """
    members = _get_shared_session_users(events)
    # Every user in an oversized session already exceeds max_links, so skip generating its edges.
    is_oversized = col("size") > max_links + 1
    edges = truncate_lineage(
        members.filter(~is_oversized)
        .groupBy("session_id")
        .agg(collect_set("user_id").alias("users"))
        .select(explode("users").alias("a"), "users")
        .select("a", explode(array_remove("users", col("a"))).alias("b"))
        .distinct()
    )
    high_degree_users = (
        edges.groupBy("a").count().filter(col("count") > max_links).select("a")
    )
    shared_logins = truncate_lineage(
        members.filter(is_oversized)
        .select("user_id")
        .union(high_degree_users)
        .distinct()
    )

    personal_edges = (
        edges.filter(col("a") < col("b"))
        .join(shared_logins.toDF("a"), "a", "left_anti")
        .join(shared_logins.toDF("b"), "b", "left_anti")
    )
    components = with_group_totals(
        connected_components(personal_edges), ["root"], "node", size=count("*")
    )
    return merge_summaries(
        ["user_id"],
        events.select("user_id"),
        shared_logins.withColumn("shared", lit(True)),
        components.withColumnRenamed("node", "user_id"),
    ).select(
        "user_id",
        isnotnull("shared").alias("is_shared"),
        coalesce("root", "user_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def compute_product_pagerank(
    events: DataFrame, iterations: int = RANK_ITERATIONS
) -> DataFrame:
    """Rank products by PageRank over product-to-product transitions within sessions."""
    clicks = events.filter(has_session()).select(
        "session_id", *_EVENT_ORDER_COLUMNS, "product_id"
    )
    clicks, ordering = assign_balanced_blocks(
        clicks, ["session_id"], _EVENT_ORDER_COLUMNS
    )
    source = col("previous.product_id")
    target = col("product_id")
    edges = truncate_lineage(
        with_previous(clicks, ordering, "product_id")
        .filter(source != target)
        .groupBy(source.alias("source"), target.alias("target"))
        .agg(count("*").alias("weight"))
    )
    products = truncate_lineage(
        events.select(col("product_id").alias("node")).distinct()
    )
    incoming = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    return (
        merge_summaries(["node"], incoming, page_rank(products, edges, iterations))
        .fillna({"in_weight": 0})
        .withColumnRenamed("node", "product_id")
    )


def _aggregate_visits(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id", "visit_start").agg(
        F.max("event_time").alias("visit_end"),
        count("*").alias("n_events"),
        count_distinct("product_id").alias("n_products"),
        purchases(),
        revenue(),
    )


def _get_shared_session_users(events: DataFrame) -> DataFrame:
    is_multi_user = F.min("user_id") != F.max("user_id")
    members = (
        prefilter_groups(
            events.filter(has_session()), ["session_id"], "event_id", is_multi_user
        )
        .select("session_id", "user_id")
        .distinct()
    )
    return truncate_lineage(
        with_group_totals(members, ["session_id"], "user_id", size=count("*"))
    )
