"""Market basket analysis. A basket is the set of products one user bought in one session.

Generating every pair in a very large basket is too costly, so this uses prefix filtering (Chaudhuri
et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006). Each product is
excluded from its largest basket during candidate generation. Two products that share two baskets
still co-occur in the smaller one, and a lookup then checks the one basket that may be uncounted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from eventdock.functions.measures import has_session, is_purchase
from eventdock.operators.skew import with_group_totals
from eventdock.workspace import truncate_lineage

# Approximate number of a basket's products that one task handles on each side of the self-join.
PRODUCTS_PER_TILE = 256


def find_copurchased_products(
    events: DataFrame, tile_size: int = PRODUCTS_PER_TILE
) -> DataFrame:
    """Return product pairs sharing at least two baskets, with lift. Exact for any basket size."""
    items = truncate_lineage(_get_basket_items(events))
    n_baskets = items.filter("opens_basket").count()

    is_largest = col("basket") == col("largest")
    pairs = _count_cooccurrences(
        items.filter(~is_largest & (col("basket.size") > 1)), tile_size
    )
    products = items.filter(is_largest).select("product_id", "baskets", "largest")
    for side in "ab":
        column_names = [f"{name}_{side}" for name in ("product", "baskets", "largest")]
        pairs = pairs.join(products.toDF(*column_names), f"product_{side}")

    # Only the smaller of the two excluded baskets can contain both products.
    a_is_smaller = col("largest_a") < col("largest_b")
    lookup_keys = {
        "basket": least("largest_a", "largest_b"),
        "product_id": when(a_is_smaller, col("product_b")).otherwise(col("product_a")),
    }
    item_lookup = items.select("basket", "product_id", lit(1).alias("found"))
    expected_cooccurrences = col("baskets_a") / n_baskets * col("baskets_b")
    return (
        pairs.withColumns(lookup_keys)
        .join(item_lookup, ["basket", "product_id"], "left")
        .withColumn("baskets_both", col("meetings") + coalesce("found", lit(0)))
        .filter(col("baskets_both") >= 2)
        .select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b")
        .withColumn("lift", col("baskets_both") / expected_cooccurrences)
    )


def _get_basket_items(events: DataFrame) -> DataFrame:
    """Return one row per basket and product, with the product's basket count and largest basket."""
    keys = ["user_id", "session_id"]
    purchases = (
        events.filter(is_purchase() & has_session())
        .select(*keys, "product_id")
        .distinct()
    )
    items = with_group_totals(
        purchases,
        keys,
        "product_id",
        size=count("*"),
        first_product=F.min("product_id"),
    ).select(
        struct("size", *keys).alias("basket"),
        "product_id",
        (col("product_id") == col("first_product")).alias("opens_basket"),
    )
    return with_group_totals(
        items, ["product_id"], "basket", baskets=count("*"), largest=F.max("basket")
    )


def _count_cooccurrences(items: DataFrame, tile_size: int) -> DataFrame:
    # Split large baskets into tiles and give each pair of tiles its own join key to avoid skew.
    n_tiles = ceil(col("basket.size") / tile_size)
    tiled = items.select(
        "basket",
        "product_id",
        pmod(xxhash64("product_id"), n_tiles).alias("own_tile"),
        explode(sequence(lit(0), n_tiles - 1)).alias("other_tile"),
    )
    left = tiled.toDF("basket", "product_a", "tile_a", "tile_b")
    right = tiled.toDF("basket", "product_b", "tile_b", "tile_a")
    return (
        left.join(right, ["basket", "tile_a", "tile_b"])
        .filter(col("product_a") < col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(count("*").alias("meetings"))
    )
