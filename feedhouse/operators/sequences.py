"""Skew-resistant operators on time-ordered rows that avoid sorting a hot key in a single task.

A window partitioned by key alone would send the busiest account or repository to a single task.
These operators bucket time instead and sort only within each (key, bucket). Cross-bucket state is
computed from one summary row per bucket, so that step scales with the time range, not the row count.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    when,
)

from feedhouse.functions.times import MICROSECOND, time_bucket_index
from feedhouse.operators.joins import lookup_join

TIME_BUCKET_SIZE = timedelta(minutes=15)


def with_session_start(
    df: DataFrame, key: str, time_col: str, gap: timedelta, *, has_hot_keys: bool = True
) -> DataFrame:
    """Add ``session_start``, starting a new session when a key is inactive for more than ``gap``.

    Without hot keys, time bucketing is skipped. The data is shuffled once by key, and downstream
    per-key or per-session operations need no further shuffle.
    """
    if not has_hot_keys:
        key_window = Window.partitionBy(key).orderBy(time_col)
        return df.withColumn(
            "session_start", _session_start(time_col, time_col, gap, key_window)
        )

    # The bucket size equals the session gap, so a key's rows in one bucket always share a session.
    bucketed = df.withColumn("slice", time_bucket_index(col(time_col), gap))
    bucket_bounds = bucketed.groupBy(key, "slice").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )

    session_start = _session_start(
        "first", "last", gap, Window.partitionBy(key).orderBy("slice")
    )
    bucket_sessions = bucket_bounds.select(
        key, "slice", session_start.alias("session_start")
    )
    return lookup_join(bucketed, bucket_sessions, [key, "slice"]).drop("slice")


def compute_trailing_counts(
    df: DataFrame, key: str, time_col: str, lookback: timedelta
) -> DataFrame:
    """Return the row count (``rows``) and rolling count (``trailing_rows``) per (key, time).

    The rolling window is ``(time - lookback, time]``: start exclusive, end inclusive.
    """
    bucket_size = 6 * lookback
    current_bucket = time_bucket_index(col(time_col), bucket_size)
    # Replicate timestamps near a bucket's end into the next bucket, whose first windows cover them.
    buckets = sequence(
        current_bucket, time_bucket_index(col(time_col) + lit(lookback), bucket_size)
    )
    timestamp_counts = (
        df.groupBy(key, time_col)
        .agg(count("*").alias("rows"))
        .withColumns(
            {
                "micros": time_bucket_index(col(time_col), MICROSECOND),
                "slice": explode(buckets),
            }
        )
    )

    # Subtracting two running sums takes linear time; a sliding frame is recomputed for every row.
    bucket_window = Window.partitionBy(key, "slice").orderBy("micros")
    expired_window = bucket_window.rangeBetween(
        Window.unboundedPreceding, -(lookback // MICROSECOND)
    )
    trailing_count = F.sum("rows").over(bucket_window) - coalesce(
        F.sum("rows").over(expired_window), lit(0)
    )
    counts = timestamp_counts.withColumn("trailing_rows", trailing_count)
    return counts.filter(col("slice") == current_bucket).select(
        key, time_col, "rows", "trailing_rows"
    )


def with_nearest_markers(
    df: DataFrame, key: str, time_col: str, is_marker: Column
) -> DataFrame:
    """As-of join each row to the marker rows with the same key.

    Adds ``previous_mark``, the latest marker timestamp strictly before the row, and ``next_mark``,
    the earliest one at or after it. Each is null if no such marker exists.
    """
    bucketed = df.withColumns(
        {
            "slice": time_bucket_index(col(time_col), TIME_BUCKET_SIZE),
            "mark": when(is_marker, col(time_col)),
        }
    )
    key_window = Window.partitionBy(key)
    cross_bucket_markers = bucketed.groupBy(key, "slice").agg(
        F.max(F.max("mark"))
        .over(_preceding_rows(key_window.orderBy("slice")))
        .alias("earlier"),
        F.min(F.min("mark"))
        .over(_preceding_rows(key_window.orderBy(desc("slice"))))
        .alias("later"),
    )

    bucket_window = Window.partitionBy(key, "slice")
    ascending_window = bucket_window.orderBy(
        time_bucket_index(col(time_col), MICROSECOND)
    )
    previous_marker = F.max("mark").over(
        ascending_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    next_marker = F.min("mark").over(bucket_window.orderBy(desc(time_col)))
    return bucketed.join(cross_bucket_markers, [key, "slice"]).select(
        *df.columns,
        coalesce(previous_marker, col("earlier")).alias("previous_mark"),
        coalesce(next_marker, col("later")).alias("next_mark"),
    )


def find_value_runs(
    df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Return one row per run of consecutive equal non-null values (gaps and islands).

    Rows are ordered by time, then value. ``run_no`` numbers each key's runs from 1. A run spans
    ``run_start`` to ``run_end``, which is the start of the next run, or null for the last run.
    """
    observations = df.select(key, time_col, value_col).distinct()
    bucket_window = Window.partitionBy(key, "slice").orderBy(time_col, value_col)
    candidate_starts = (
        observations.withColumn(
            "slice", time_bucket_index(col(time_col), TIME_BUCKET_SIZE)
        )
        .withColumn(
            "repeats", lag(value_col).over(bucket_window).eqNullSafe(col(value_col))
        )
        .filter(~col("repeats"))
        .withColumns(
            {
                "position": row_number().over(bucket_window),
                "next": lead(time_col).over(bucket_window),
            }
        )
    )

    is_first = col("position") == 1
    bucket_summaries = candidate_starts.groupBy(key, "slice").agg(
        count("*").alias("heads"),
        min_by(value_col, "position").alias("first_value"),
        max_by(value_col, "position").alias("last_value"),
        F.min(time_col).alias("first_time"),
        F.min(when(is_first, col("next"))).alias("second_time"),
    )

    # A bucket's first candidate is not a new run if the previous bucket ended with the same value.
    key_window = Window.partitionBy(key).orderBy("slice")
    continues_run = lag("last_value").over(key_window).eqNullSafe(col("first_value"))
    new_run_count = col("heads") - col("continues").cast("int")
    first_run_start = when(col("continues"), col("second_time")).otherwise(
        col("first_time")
    )
    descending_window = Window.partitionBy(key).orderBy(desc("slice"))
    cross_bucket_state = bucket_summaries.withColumn("continues", continues_run).select(
        key,
        "slice",
        "continues",
        (F.sum(new_run_count).over(key_window) - col("heads")).alias("offset"),
        F.min(first_run_start)
        .over(_preceding_rows(descending_window))
        .alias("later_start"),
    )

    run_starts = candidate_starts.join(cross_bucket_state, [key, "slice"]).filter(
        ~(is_first & col("continues"))
    )
    return run_starts.select(
        key,
        (col("offset") + col("position")).alias("run_no"),
        value_col,
        col(time_col).alias("run_start"),
        coalesce("next", "later_start").alias("run_end"),
    )


def _session_start(
    start_col: str, end_col: str, gap: timedelta, window: WindowSpec
) -> Column:
    """Return the session start time for rows that each span ``start_col`` to ``end_col``."""
    continues_session = col(start_col) - lag(end_col).over(window) <= lit(gap)
    return F.max(when(continues_session, None).otherwise(col(start_col))).over(window)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
