"""Site-wide volume metrics: exact hourly counts and estimates from fixed-size sketches."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    unix_date,
    when,
    xxhash64,
)

from feedhouse.functions.event_types import category_of
from feedhouse.functions.names import dimension_keys
from feedhouse.functions.times import date_of, hour_floor
from feedhouse.operators.joins import estimate_frequent_items

# A HyperLogLog sketch has at most 2**14 buckets (8 KB), giving a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def count_hourly_by_category(events: DataFrame) -> DataFrame:
    """Count events, distinct actors and distinct repositories per hour and category."""
    return (
        events.dropna(subset=["type", "created_at_ts"])
        .select(
            hour_floor(col("created_at_ts")).alias("event_hour"),
            category_of(col("type")).alias("event_category"),
            dimension_keys(col("actor_login"), col("repo_name")),
        )
        .groupBy("event_hour", "event_category", "dimension", "key_value")
        .count()
        .groupBy("event_hour", "event_category")
        .agg(
            F.sum(_value_for_dimension("actor", "count")).alias("events"),
            count(_value_for_dimension("actor", "key_value")).alias("actors"),
            count(_value_for_dimension("repo", "key_value")).alias("repos"),
        )
    )


def estimate_daily_distinct_counts(events: DataFrame) -> DataFrame:
    """Count rows and estimate distinct events, actors and repositories per day in one scan."""
    columns = {
        "approx_events": "id",
        "approx_actors": "actor_login",
        "approx_repos": "repo_name",
    }
    return (
        events.filter(col("created_at_ts").isNotNull())
        .groupBy(date_of(col("created_at_ts")).alias("event_day"))
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_estimate(_build_hll_sketch(column)).alias(alias)
                for alias, column in columns.items()
            ),
        )
    )


def build_daily_actor_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of actors per repository and day."""
    return (
        events.dropna(subset=["actor_login", "repo_name", "created_at_ts"])
        .groupBy("repo_name", date_of(col("created_at_ts")).alias("event_day"))
        .agg(_build_hll_sketch("actor_login").alias("sketch"))
    )


def estimate_rolling_actors(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Merge daily sketches to estimate each repository's distinct actors over the last ``days``."""
    rolling_window = (
        Window.partitionBy("repo_name")
        .orderBy(unix_date("event_day"))
        .rangeBetween(1 - days, 0)
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window))
    return sketches.select(
        "repo_name", "event_day", estimate.alias(f"approx_actors_{days}d")
    )


def find_heavy_hitters(
    events: DataFrame, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find accounts and repositories whose share of the non-null keys is at least ``support``.

    A frequent-items sketch avoids shuffling every key. Its error bound is deterministic: with
    ``m`` counters, a count is off by at most ``3.5 / m`` of the rows. The sketch is sized for
    ``error / 2``, so no key at ``support`` is missed and none below ``support - error`` is
    reported.
    """
    num_counters = math.ceil(7 / error)
    max_items = math.ceil(1 / (support - error))

    def find_frequent_keys(dimension: str, column: str) -> DataFrame:
        return (
            estimate_frequent_items(events, col(column), max_items, num_counters)
            .select("total", inline("top").alias("key_value", "approx_events"))
            .filter(col("approx_events") >= (support - error / 2) * col("total"))
            .select(lit(dimension).alias("dimension"), "key_value", "approx_events")
        )

    return find_frequent_keys("actor", "actor_login").union(
        find_frequent_keys("repo", "repo_name")
    )


def _value_for_dimension(dimension: str, column: str) -> Column:
    return when(col("dimension") == dimension, col(column))


def _build_hll_sketch(column: str) -> Column:
    # Hash the values first: the sketch ignores empty strings, which must count as a name.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, _HLL_LG_CONFIG_K)
