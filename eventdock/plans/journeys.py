"""User journey reports over the stored events."""

from pyspark.sql import DataFrame, SparkSession

from eventdock.reports import journeys
from eventdock.sources import datasets


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view-to-purchase conversion funnel for each product."""
    return journeys.compute_conversion_funnel(datasets.stored_events(spark, data_dir))


PRODUCT_CONVERSION_SQL = """
WITH users AS (
    SELECT product_id, user_id, first_view, bool_or(event_type = 'purchase') AS bought,
           min((epoch_us(event_time) - epoch_us(first_view)) / 1e6)
               FILTER (event_type = 'purchase' AND event_time >= first_view) AS wait
    FROM (SELECT *, min(event_time) FILTER (event_type = 'view')
                        OVER (PARTITION BY product_id, user_id) AS first_view
          FROM stored_events)
    GROUP BY ALL
)
SELECT product_id, count(first_view) AS viewers, count(*) FILTER (bought) AS buyers,
       count(wait) AS converted, converted / nullif(viewers, 0) AS conversion_rate,
       avg(wait) AS avg_seconds_to_buy
FROM users GROUP BY product_id
"""


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity timeout, ignoring session IDs."""
    return journeys.visits(datasets.stored_events(spark, data_dir))


VISIT_NUMBERS_SQL = """
SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_id ORDER BY event_time) AS visit
FROM (SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) pause
      FROM stored_events)
"""

USER_VISITS_SQL = f"""
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS n_events,
       count(DISTINCT product_id) AS n_products,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(total_amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(22, 2) AS revenue
FROM ({VISIT_NUMBERS_SQL}) GROUP BY user_id, visit
"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last view of the product in the prior week, if any."""
    return journeys.attribute_purchases(datasets.stored_events(spark, data_dir))


PURCHASE_ATTRIBUTION_SQL = """
SELECT p.event_id AS purchase_id, p.user_id, p.product_id, v.event_id AS view_id,
       (epoch_us(p.event_time) - epoch_us(v.event_time)) / 1e6 AS gap_sec,
       (p.price - v.price)::DECIMAL(11, 2) AS price_change
FROM stored_events p
LEFT JOIN stored_events v
    ON v.event_type = 'view' AND v.user_id = p.user_id AND v.product_id = p.product_id
   AND v.event_time BETWEEN p.event_time - INTERVAL 168 HOUR AND p.event_time
WHERE p.event_type = 'purchase'
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY v.event_time DESC, v.event_id DESC) = 1
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new users."""
    return journeys.weekly_retention(datasets.stored_events(spark, data_dir))


WEEKLY_RETENTION_SQL = """
WITH weeks AS (
    SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT *, date_trunc('week', event_time)::DATE AS week FROM stored_events)
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, cohort_users,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buying_users,
       active_users / cohort_users AS retention
FROM weeks JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users
                 FROM weeks GROUP BY ALL) USING (cohort_week)
GROUP BY 1, 2, 3
"""


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components, such as households, based on shared sessions."""
    return journeys.linked_users(datasets.stored_events(spark, data_dir))


LINKED_USERS_SQL = """
WITH RECURSIVE members AS (
    SELECT DISTINCT session_id, user_id FROM stored_events WHERE session_id != 'unknown'
), links AS (
    SELECT DISTINCT x.user_id AS a, y.user_id AS b
    FROM members x JOIN members y USING (session_id) WHERE x.user_id != y.user_id
), shared AS (
    SELECT a FROM links GROUP BY a HAVING count(*) > 10
), personal AS (
    SELECT * FROM links WHERE a NOT IN (FROM shared) AND b NOT IN (FROM shared)
), reach(user_id, other) AS (
    SELECT user_id, user_id FROM stored_events
    UNION
    SELECT user_id, b FROM reach JOIN personal ON other = a
)
SELECT user_id, user_id IN (FROM shared) AS is_shared, min(other) AS group_id,
       count(*) AS group_size
FROM reach GROUP BY user_id
"""


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank from product-to-product transitions within sessions."""
    return journeys.compute_product_pagerank(datasets.stored_events(spark, data_dir))
