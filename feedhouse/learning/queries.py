"""Entry points that train and apply the models on the tables in a data directory.

Data on or after ``held_out_from`` is excluded from training and used for evaluation. Metrics are
logged and stored in the ``score`` column's metadata, so they are persisted with it in Parquet.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedhouse.functions.times import date_of
from feedhouse.learning import (
    automation,
    forecast,
    recommendations,
    returning,
    segments,
)
from feedhouse.learning.scoring import area_under_roc
from feedhouse.network.graph import build_weighted_edges
from feedhouse.sources.inputs import load, load_all
from feedhouse.sources.workspace import materialize

log = logging.getLogger(__name__)

DEFAULT_HOLDOUT_START = date(2024, 6, 15)


def automation_classifier(
    spark: SparkSession, data_dir: str, held_out_from: date = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Predict the probability that each account is automated, so reports can exclude bots."""
    events, labels = load_all(spark, data_dir, "warehouse_events", "account_labels")
    scored = automation.score_accounts(events, labels, held_out_from)
    return _attach_metrics(
        scored.drop("is_automated"), area_under_roc=automation.compute_test_auc(scored)
    )


def actor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four segments by their shares of code, PR, issue and other events."""
    return segments.segment_accounts(load(spark, data_dir, "warehouse_events"))


def repo_recommendations(
    spark: SparkSession, data_dir: str, held_out_from: date = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Recommend ten repositories per account that it has not contributed to yet."""
    events = load(spark, data_dir, "warehouse_events")
    is_training = date_of(col("created_at_ts")) < held_out_from
    interactions = materialize(build_weighted_edges(events.filter(is_training)))
    recommended = recommendations.recommend(interactions)
    hit_rate = recommendations.hit_rate(
        recommended, interactions, build_weighted_edges(events.filter(~is_training))
    )
    return _attach_metrics(recommended, hit_rate=hit_rate)


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, held_out_from: date = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Return one week of forecast and actual hourly event volume per category."""
    return forecast.forecast_volume(
        load(spark, data_dir, "warehouse_events"), held_out_from
    )


def actor_return_prediction(
    spark: SparkSession, data_dir: str, held_out_from: date = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Predict the probability that each known account is active in the following week."""
    scored = returning.predict_returning_accounts(
        load(spark, data_dir, "warehouse_events"), held_out_from
    )
    return _attach_metrics(scored, area_under_roc=area_under_roc(scored, "returned"))


def _attach_metrics(scored: DataFrame, **metrics: float | None) -> DataFrame:
    log.info("Accuracy on held-out data: %s", metrics)
    metadata = {name: value for name, value in metrics.items() if value is not None}
    return scored.withMetadata("score", metadata)
