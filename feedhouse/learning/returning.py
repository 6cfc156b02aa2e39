"""Predict which known accounts will be active again."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    exp,
    explode,
    lit,
    log,
    log1p,
    when,
)

from feedhouse.functions.times import date_of
from feedhouse.learning.scoring import fit_logistic_score
from feedhouse.sources.workspace import materialize

_FEATURES = ("volume", "active_days", "days_away", "days_known", "recent_days")


def predict_returning_accounts(
    events: DataFrame, as_of: date, horizon_days: int = 7
) -> DataFrame:
    """Score how likely each account seen before ``as_of`` is to be active within the horizon.

    The model is trained on a snapshot from one horizon earlier, so all labels predate ``as_of``.
    Later events only populate the ``returned`` label used for evaluation.
    """
    train_cutoff = as_of - timedelta(days=horizon_days)
    snapshots = materialize(
        _build_feature_snapshots(events, [train_cutoff, as_of], horizon_days)
    )
    score = fit_logistic_score(
        snapshots.filter(col("cutoff") == train_cutoff), _FEATURES, "returned"
    )
    current_snapshot = snapshots.filter(col("cutoff") == as_of)
    return current_snapshot.select(
        "actor_login", "history_events", "returned", score.alias("score")
    )


def _build_feature_snapshots(
    events: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the ``returned`` label per cutoff and known account."""
    age_days = datediff("cutoff", "day")
    history_age_days = when(age_days > 0, age_days)
    history_events = F.sum(when(age_days > 0, col("count")))
    return (
        events.dropna(subset=["actor_login", "created_at_ts"])
        .groupBy("actor_login", date_of(col("created_at_ts")).alias("day"))
        .count()
        .withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy("actor_login", "cutoff")
        .agg(
            history_events.alias("history_events"),
            bool_or(age_days.between(1 - horizon_days, 0)).alias("returned"),
            log(history_events).alias("volume"),
            log(count(history_age_days)).alias("active_days"),
            log(F.min(history_age_days)).alias("days_away"),
            log(F.max(history_age_days)).alias("days_known"),
            log1p(F.sum(exp(-history_age_days / horizon_days))).alias("recent_days"),
        )
        .filter(col("history_events").isNotNull())
    )
