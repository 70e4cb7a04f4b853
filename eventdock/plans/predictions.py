"""Models trained on the stored events."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventdock.functions.times import timestamp_literal
from eventdock.models import propensity
from eventdock.models.recommendations import recommend
from eventdock.models.segments import segment
from eventdock.sources import datasets
from eventdock.workspace import new_run_folder, written

TRAIN_UNTIL = datetime(2025, 3, 24, tzinfo=timezone.utc)


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = TRAIN_UNTIL,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a propensity model on events before `train_until`, save it and score holdout views."""
    events = datasets.stored_events(spark, data_dir)
    is_train = col("event_time") < timestamp_literal(train_until)
    model = propensity.train(events.filter(is_train))
    model.save(model_dir or new_run_folder(spark, "propensity_model"))
    holdout_views = propensity.label_views(events.filter(~is_train))
    return propensity.score(model, holdout_views).select(
        "event_id", "converted", "probability"
    )


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = TRAIN_UNTIL,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend five unseen products per user in the training set, then write and return them."""
    events = datasets.stored_events(spark, data_dir)
    recommendations = recommend(
        events.filter(col("event_time") < timestamp_literal(train_until))
    )
    return written(
        recommendations, output_dir or new_run_folder(spark, "recommendations")
    )


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's activity and spending, and assign them to one of five segments."""
    return segment(datasets.stored_events(spark, data_dir))
