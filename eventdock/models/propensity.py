"""Purchase propensity model for product views.

The model is a logistic regression on the view's product, category and user. Feature hashing keeps
the model size fixed as their cardinality grows, and unseen values need no special handling.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from eventdock.functions.measures import is_purchase, is_view, normalized_category
from eventdock.functions.times import add_seconds, time_bucket_index
from eventdock.operators.combining import union_by_name
from eventdock.operators.skew import salted_join
from eventdock.schema import CONVERSION_SECONDS
from eventdock.workspace import truncate_lineage

HASHED_FEATURES = 1 << 16
MAX_ITERATIONS = 20

# Standard deviation of the zero-mean Gaussian prior on each weight, in log odds.
WEIGHT_PRIOR = 0.4

_FEATURES = ["product", "shelf", "account"]
_JOIN_KEYS = ["user_id", "session_id", "product_id", "slot"]


def label_views(events: DataFrame) -> DataFrame:
    """Return views, labelled ``converted`` if bought in the same session within 30 minutes.

    Events are grouped into time buckets of that length. Only the last purchase in a view's bucket
    and the first in the next affect the label, so each view joins to at most one row regardless of
    how many purchases follow it.
    """
    time = col("event_time")
    bucket = time_bucket_index("event_time", CONVERSION_SECONDS)
    nearest_purchases = (
        events.filter(is_purchase())
        .withColumn("slot", explode(array(bucket, bucket - 1)))
        .groupBy(*_JOIN_KEYS)
        .agg(
            F.max(when(col("slot") == bucket, time)).alias("last_here"),
            F.min(when(col("slot") < bucket, time)).alias("first_after"),
        )
    )
    window_end = add_seconds(time, CONVERSION_SECONDS)
    in_window = (col("last_here") >= time) | (col("first_after") <= window_end)
    views = events.filter(is_view()).withColumn("slot", bucket)
    return salted_join(views, nearest_purchases, _JOIN_KEYS, "event_id", "left").select(
        *events.columns, coalesce(in_window, lit(False)).alias("converted")
    )


def train(events: DataFrame) -> PipelineModel:
    """Fit the model on the views in ``events``, with labels derived from its purchases."""
    label = col("converted").cast("double").alias("label")
    observed = _with_features(label_views(events)).groupBy(*_FEATURES, label).count()
    # Laplace smoothing: one pseudo-count per class keeps the fit finite on empty or one-class data.
    pseudo_counts = events.sparkSession.range(0, 2, 1, 1).select(
        col("id").cast("double").alias("label"), lit(1).alias("count")
    )
    examples = truncate_lineage(union_by_name(observed, pseudo_counts))
    (n_views,) = examples.agg(F.sum("count")).first()
    stages = [
        FeatureHasher(
            inputCols=_FEATURES, outputCol="features", numFeatures=HASHED_FEATURES
        ),
        LogisticRegression(
            weightCol="count",
            family="binomial",
            standardization=False,
            regParam=1 / (WEIGHT_PRIOR**2 * n_views),
            maxIter=MAX_ITERATIONS,
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def score(model: PipelineModel, views: DataFrame) -> DataFrame:
    """Add the predicted conversion ``probability`` to each view."""
    scored = model.transform(_with_features(views))
    return scored.select(
        *views.columns, vector_to_array("probability")[1].alias("probability")
    )


def _with_features(views: DataFrame) -> DataFrame:
    values = (
        col("product_id").cast("string"),
        normalized_category(),
        col("user_id").cast("string"),
    )
    return views.withColumns(dict(zip(_FEATURES, values)))
