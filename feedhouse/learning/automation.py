"""Classify accounts as automated or human from event timing and event types.

Human activity clusters in daytime sessions, mostly on weekdays. Automated accounts emit isolated
events at all hours, at the same minute of the hour. The login is never used as a feature.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    count_if,
    hour,
    hypot,
    lit,
    log,
    log1p,
    minute,
    second,
    sin,
    weekday,
    when,
)

from feedhouse.functions.event_types import CATEGORY_TYPES
from feedhouse.functions.times import HOUR, time_bucket_index
from feedhouse.learning.scoring import area_under_roc, fit_logistic_score
from feedhouse.sources.workspace import materialize

# Cycle lengths for the periodicity features, from one day down to the scale of timer jitter.
_CYCLE_PERIODS_SECONDS = (86_400, 3600, 600, 120)


def build_account_features(events: DataFrame) -> DataFrame:
    """Return one row per account with its ``events`` count followed by the model features."""
    event_time = col("created_at_ts")
    event_count = count("*")
    active_hours = count_distinct(time_bucket_index(event_time, HOUR))
    features = {
        "volume": log(event_count),
        "hours_per_event": active_hours / event_count,
        "weekend_share": count_if(weekday(event_time) >= 5) / event_count,
        "code_share": count_if(col("type").isin(*CATEGORY_TYPES["Code"])) / event_count,
    }
    second_of_day = (
        hour(event_time) * 3600 + minute(event_time) * 60 + second(event_time)
    )
    for period in _CYCLE_PERIODS_SECONDS:
        concentration = _phase_concentration(second_of_day / period)
        features[f"rhythm_{period}"] = concentration
        # Small samples can look periodic by chance, so also add a version weighted by active hours.
        features[f"lasting_rhythm_{period}"] = concentration * log1p(active_hours)
    return (
        events.filter(col("actor_login").isNotNull())
        .groupBy("actor_login")
        .agg(
            event_count.alias("events"),
            *(expr.alias(name) for name, expr in features.items()),
        )
    )


def score_accounts(events: DataFrame, labels: DataFrame, test_start: date) -> DataFrame:
    """Train on labels reviewed before ``test_start`` and score every account from 0 to 1."""
    features = build_account_features(events)
    split = (
        when(col("reviewed_on").isNull(), "unlabelled")
        .when(col("reviewed_on") < test_start, "train")
        .otherwise("test")
    )
    dataset = materialize(features.join(labels, "actor_login", "left"))
    dataset = dataset.withColumn("label_use", split)
    training = dataset.filter(col("label_use") == "train")
    score = fit_logistic_score(
        training, features.drop("actor_login", "events").columns, "is_automated"
    )
    scored = dataset.withColumn("score", score)
    return scored.select("actor_login", "events", "label_use", "score", "is_automated")


def compute_test_auc(scored: DataFrame) -> float | None:
    """Compute ROC AUC on the test split."""
    return area_under_roc(scored.filter(col("label_use") == "test"), "is_automated")


def _phase_concentration(phase: Column) -> Column:
    """Aggregate phases to their mean resultant length: 1 if identical, near 0 if uniform."""
    angle = 2 * math.pi * phase
    return coalesce(hypot(avg(sin(angle)), avg(cos(angle))), lit(0.0))
