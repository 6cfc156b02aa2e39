"""Audits of warehouse load lag and of late-arriving events missed by the lookback window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
)

from feedhouse.functions.times import clock_hours_between, date_of, seconds_between

CANDIDATE_LOOKBACK_HOURS = (1, 2, 3, 6, 12, 24, 48, 96)

_PERCENTILES = (50, 90, 99)


def find_missed_events(source: DataFrame, lookback_hours: int = 1) -> DataFrame:
    """Return events whose rows were all loaded too late for the lookback window."""
    return (
        source.dropna(subset=["id", "created_at_ts"])
        .groupBy(col("id").alias("event_id"))
        .agg(
            F.min(_lag_hours()).alias("hours_needed"),
            F.min("created_at_ts").alias("first_created_at"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
        .filter(col("hours_needed") > lookback_hours)
    )


def compute_lookback_miss_rates(
    source: DataFrame, candidate_hours: Sequence[int] = CANDIDATE_LOOKBACK_HOURS
) -> DataFrame:
    """Compute the fraction of rows each candidate lookback window would miss, per load day."""
    miss_counts = [
        struct(
            lit(hours).alias("lookback_hours"),
            count_if(col("lag") > hours).alias("missed_rows"),
        )
        for hours in candidate_hours
    ]
    return (
        _select_load_day_and_lag(source, _lag_hours())
        .groupBy("load_day")
        .agg(count("*").alias("loaded_rows"), array(*miss_counts).alias("missed"))
        .select("load_day", "loaded_rows", inline("missed"))
        .select("load_day", "lookback_hours", "loaded_rows", "missed_rows")
        .withColumn("missed_share", col("missed_rows") / col("loaded_rows"))
    )


def estimate_lag_quantiles(source: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate p50/p90/p99 lag in seconds per load day, with rank error up to ``1 / accuracy``."""
    quantiles = percentile_approx("lag", [pct / 100 for pct in _PERCENTILES], accuracy)
    lag = seconds_between(col("created_at_ts"), col("loaded_at"))
    quantile_cols = [
        quantiles[i].alias(f"p{pct}_seconds") for i, pct in enumerate(_PERCENTILES)
    ]
    grouped_by_day = _select_load_day_and_lag(source, lag).groupBy("load_day")
    return grouped_by_day.agg(count("*").alias("row_count"), *quantile_cols)


def _lag_hours() -> Column:
    return clock_hours_between(col("created_at_ts"), col("loaded_at"))


def _select_load_day_and_lag(source: DataFrame, lag: Column) -> DataFrame:
    timestamped_df = source.filter(col("created_at_ts").isNotNull())
    return timestamped_df.select(
        date_of(col("loaded_at")).alias("load_day"), lag.alias("lag")
    )
