"""Sales reports over the stored events."""

from pyspark.sql import DataFrame, SparkSession

from eventdock.reports import baskets, sales
from eventdock.sources import datasets


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views, purchases, buyers and revenue by date and category, including totals."""
    return sales.compute_revenue_rollup(datasets.stored_events(spark, data_dir))


REVENUE_ROLLUP_SQL = """
SELECT CASE WHEN event_date IS NULL THEN 'all' WHEN category IS NULL THEN 'date'
            ELSE 'category' END AS level,
       event_date, category, count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (bought) AS purchases, count(DISTINCT user_id) FILTER (bought) AS buyers,
       coalesce(sum(quantity) FILTER (bought), 0)::BIGINT AS units,
       coalesce(sum(total_amount) FILTER (bought), 0)::DECIMAL(22, 2) AS revenue
FROM (SELECT *, event_time::DATE AS event_date, event_type = 'purchase' AS bought
      FROM stored_events)
GROUP BY ROLLUP (event_date, category) HAVING count(*) > 0
"""


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each week and catalog category."""
    return sales.rank_top_products(
        datasets.stored_events(spark, data_dir), datasets.products(spark, data_dir)
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH weekly AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start,
           coalesce(p.category, '(unknown)') AS category, product_id,
           sum(quantity)::BIGINT AS units, sum(total_amount)::DECIMAL(22, 2) AS revenue
    FROM stored_events LEFT JOIN products p USING (product_id)
    WHERE event_type = 'purchase' GROUP BY ALL
)
SELECT week_start, category,
       (row_number() OVER (shelf ORDER BY revenue DESC, product_id))::INTEGER AS place,
       product_id, units, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER shelf, 0)::DOUBLE AS revenue_share
FROM weekly WINDOW shelf AS (PARTITION BY week_start, category) QUALIFY place <= 5
"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price validity periods from the prices on its events."""
    return sales.build_price_periods(datasets.stored_events(spark, data_dir))


PRICE_HISTORY_SQL = """
WITH days AS (
    SELECT product_id, day, first(price ORDER BY n DESC, price) AS price, sum(n) AS n
    FROM (SELECT product_id, event_time::DATE AS day, price, count(*) AS n
          FROM stored_events GROUP BY ALL)
    GROUP BY product_id, day
), periods AS (
    SELECT product_id, min(day) AS valid_from, price, sum(n)::BIGINT AS n_events
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
                    - row_number() OVER (PARTITION BY product_id, price ORDER BY day) AS island
          FROM days)
    GROUP BY product_id, price, island
)
SELECT product_id, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       price, n_events
FROM periods
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs purchased together in at least two sessions and compute their lift."""
    return baskets.find_copurchased_products(datasets.stored_events(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT user_id, session_id, product_id FROM stored_events
          WHERE event_type = 'purchase' AND session_id != 'unknown')
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT (user_id, session_id)) FROM items)
           / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b USING (user_id, session_id) WHERE a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
"""
