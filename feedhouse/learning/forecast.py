"""Forecast hourly event volume by category."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    datediff,
    explode,
    lit,
    percentile,
    timestamp_add,
    weekday,
)

from feedhouse.functions.event_types import CATEGORIES, category_of
from feedhouse.functions.times import date_of, hour_floor, start_of_day
from feedhouse.sources.workspace import materialize


def forecast_volume(
    events: DataFrame,
    start_date: date,
    horizon_days: int = 7,
    half_weight_days: int = 28,
) -> DataFrame:
    """Return forecast and actual event counts per category and hour, from ``start_date``.

    Weekdays and weekends are modelled separately. The forecast is the weighted median daily
    volume, which is robust to outages and spikes, times the hour-of-day and category shares.
    All prior days are used. Each is weighted by volume, so days with only a few outlier timestamps
    do not skew the median. Weights decay with age, reaching half at ``half_weight_days``.
    """
    hourly_counts = materialize(
        events.dropna(subset=["type", "created_at_ts"])
        .groupBy(
            category_of(col("type")).alias("event_category"),
            hour_floor(col("created_at_ts")).alias("event_hour"),
        )
        .agg(count("*").alias("actual_events"))
    )
    age_days = datediff(lit(start_date), "day")
    weight = col("actual_events") / (1 + (age_days / half_weight_days) ** 2)
    history = (
        _add_calendar_features(hourly_counts)
        .filter(age_days >= 1)
        .withColumn("weight", weight)
    )
    daily_level = (
        history.groupBy("is_weekend", "day")
        .agg(
            F.sum("actual_events").alias("events"),
            ceil(F.sum("weight")).alias("weight"),
        )
        .groupBy("is_weekend")
        .agg(percentile("events", 0.5, col("weight")).alias("level"))
    )

    start_time = start_of_day(start_date)
    forecast_grid = events.sparkSession.range(horizon_days * 24).select(
        explode(lit([*CATEGORIES])).alias("event_category"),
        timestamp_add("HOUR", "id", start_time).alias("event_hour"),
    )
    forecast = col("level") * col("clock_hour_share") * col("event_category_share")
    return (
        _add_calendar_features(forecast_grid)
        .join(daily_level, "is_weekend", "left")
        .join(
            _compute_event_shares(history, "clock_hour"),
            ["is_weekend", "clock_hour"],
            "left",
        )
        .join(
            _compute_event_shares(history, "event_category"),
            ["is_weekend", "event_category"],
            "left",
        )
        .join(hourly_counts, ["event_category", "event_hour"], "left")
        .select(
            "event_category",
            "event_hour",
            "actual_events",
            forecast.alias("forecast_events"),
        )
        .fillna(0)
    )


def _add_calendar_features(df: DataFrame) -> DataFrame:
    hour = col("event_hour")
    return df.withColumns(
        {
            "day": date_of(hour),
            "is_weekend": weekday(hour) >= 5,
            "clock_hour": F.hour(hour),
        }
    )


def _compute_event_shares(history: DataFrame, column: str) -> DataFrame:
    """Compute the weighted event share per value of ``column``, split by weekday and weekend."""
    weighted_count = F.sum("weight")
    share = weighted_count / F.sum(weighted_count).over(
        Window.partitionBy("is_weekend")
    )
    return history.groupBy("is_weekend", column).agg(share.alias(f"{column}_share"))
