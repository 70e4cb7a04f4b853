"""Segment users by activity and spending."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from eventdock.functions.draws import DEFAULT_SEED
from eventdock.functions.measures import event_date, purchases, revenue, views
from eventdock.workspace import truncate_lineage

_FEATURE_COLUMNS = ("views", "purchases", "active_days", "revenue")


def segment(
    events: DataFrame, n_segments: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each user's activity metrics and k-means ``segment``.

    Features are log-transformed and standardised, so that a few very active accounts don't
    dominate the clusters.
    """
    active_days = count_distinct(event_date()).alias("active_days")
    users = truncate_lineage(
        events.groupBy("user_id").agg(views(), purchases(), active_days, revenue())
    )

    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _FEATURE_COLUMNS
    ]
    # Skip constant features: rounding error would give them a tiny stddev and scaling amplify it.
    moments = users.agg(
        *(
            struct(avg(x), when(F.min(x) < F.max(x), stddev_pop(x)))
            for x in log_features
        )
    ).first()
    scaled_features = [
        (x - mean) / stddev
        for x, (mean, stddev) in zip(log_features, moments)
        if stddev
    ]
    if not scaled_features:
        return users.withColumn("segment", lit(0))

    user_features = users.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=n_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        user_features
    )
    return model.transform(user_features).drop("features")
