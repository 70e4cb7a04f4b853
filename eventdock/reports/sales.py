"""Sales reports: revenue, top products, top buyer and price history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    lag,
    lead,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from eventdock.functions.measures import (
    event_date,
    is_purchase,
    purchases,
    revenue,
    views,
)
from eventdock.functions.times import utc_week
from eventdock.workspace import truncate_lineage

UNKNOWN_CATEGORY = "(unknown)"


def compute_revenue_rollup(events: DataFrame) -> DataFrame:
    """Aggregate sales by date and category, with daily subtotals and a grand total."""
    grouping_id = F.grouping_id()
    level = (
        when(grouping_id == 0, "category")
        .when(grouping_id == 1, "date")
        .otherwise("all")
    )
    totals = (
        events.select("*", event_date())
        .rollup("event_date", "category")
        .agg(
            level.alias("level"),
            views(),
            purchases(),
            count_distinct(when(is_purchase(), col("user_id"))).alias("buyers"),
            F.sum(when(is_purchase(), col("quantity")).otherwise(0)).alias("units"),
            revenue(),
        )
    )
    return totals.select("level", *totals.drop("level").columns)


def rank_top_products(
    events: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by revenue for each week and catalog category."""
    keys = ["week_start", "category"]
    sales = truncate_lineage(
        events.filter(is_purchase())
        .groupBy(utc_week("event_time").alias("week_start"), "product_id")
        .agg(F.sum("quantity").alias("units"), revenue())
        .join(products.select("product_id", "category"), "product_id", "left")
        .fillna({"category": UNKNOWN_CATEGORY})
    )
    group_totals = sales.groupBy(*keys).agg(
        F.sum("revenue").cast("double").alias("shelf_revenue")
    )
    rank_window = Window.partitionBy(*keys).orderBy(desc("revenue"), "product_id")
    share = try_divide(col("revenue").cast("double"), "shelf_revenue")
    return (
        sales.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(group_totals, keys)
        .select(
            *keys,
            "place",
            "product_id",
            "units",
            "revenue",
            share.alias("revenue_share")
        )
    )


def find_top_buyer(events: DataFrame) -> int | None:
    """Return the user ID of the largest single purchase, or ``None`` if there are no purchases."""
    sort_key = struct(-col("total_amount"), "user_id")
    return events.filter(is_purchase()).agg(min_by("user_id", sort_key)).first()[0]


def build_price_periods(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's most frequent daily price."""
    modal_price = min_by("price", struct(-col("count"), "price"))
    daily_prices = (
        events.groupBy("product_id", event_date(), "price")
        .count()
        .groupBy("product_id", "event_date")
        .agg(modal_price.alias("price"), F.sum("count").alias("n_events"))
    )
    product_window = Window.partitionBy("product_id")
    date_window = product_window.orderBy("event_date")
    is_unchanged = col("price").eqNullSafe(lag("price").over(date_window))
    valid_to = lead("valid_from").over(product_window.orderBy("valid_from"))
    return (
        daily_prices.withColumn("changed_on", when(~is_unchanged, col("event_date")))
        .withColumn("valid_from", F.max("changed_on").over(date_window))
        .groupBy("product_id", "valid_from", "price")
        .agg(F.sum("n_events").alias("n_events"))
        .select(
            "product_id", "valid_from", valid_to.alias("valid_to"), "price", "n_events"
        )
    )
