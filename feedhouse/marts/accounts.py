"""Account marts built from flattened events. Input rows are not deduplicated."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    dense_rank,
    explode,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from feedhouse.functions.times import date_of, week_start
from feedhouse.operators.joins import find_hot_keys
from feedhouse.operators.ranking import most_frequent
from feedhouse.operators.sequences import compute_trailing_counts, with_session_start
from feedhouse.session import get_shuffle_partitions
from feedhouse.sources.workspace import materialize

_SESSION_KEYS = ["actor_login", "session_start"]


def build_profiles(events: DataFrame) -> DataFrame:
    """Compute each account's event and repo counts, active period, longest streak and main repo."""
    events = _drop_null_actor_or_time(events)
    daily_activity = events.groupBy(
        "actor_login", date_of(col("created_at_ts")).alias("day")
    ).agg(
        F.min("created_at_ts").alias("first_seen"),
        F.max("created_at_ts").alias("last_seen"),
    )
    actor_window = Window.partitionBy("actor_login").orderBy("day")
    is_consecutive = datediff("day", lag("day").over(actor_window)) == 1
    streak_start = F.max(when(is_consecutive, None).otherwise(col("day"))).over(
        actor_window
    )
    activity_stats = (
        daily_activity.withColumn(
            "streak", datediff("day", streak_start).cast("long") + 1
        )
        .groupBy("actor_login")
        .agg(
            count("*").alias("active_days"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max("streak").alias("longest_streak"),
        )
    )
    repo_stats = (
        events.groupBy("actor_login", "repo_name")
        .count()
        .groupBy("actor_login")
        .agg(
            F.sum("count").alias("events"),
            count("repo_name").alias("repos"),
            most_frequent("repo_name", "count").alias("main_repo"),
        )
    )
    return repo_stats.join(activity_stats, "actor_login").select(
        "actor_login", "events", "repos", *activity_stats.columns[1:], "main_repo"
    )


def count_rolling_active(
    events: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """For each day with events, count distinct active accounts over the trailing ``spans`` days.

    On any given day, an account is counted only through its latest active day, which stays valid
    until its next one. This reduces exact distinct counts to sums over a small histogram.
    """
    active_days = _drop_null_actor_or_time(events).select(
        "actor_login", date_of(col("created_at_ts")).alias("day")
    )
    actor_window = Window.partitionBy("actor_login").orderBy("day")
    validity_days = least(
        datediff(lead("day").over(actor_window), "day"), lit(max(spans))
    )
    histogram = (
        active_days.distinct()
        .withColumns(
            {
                "counts_for": validity_days,
                "is_new": lag("day").over(actor_window).isNull(),
            }
        )
        .groupBy("day", "counts_for", "is_new")
        .count()
    )

    age = col("age")
    conditions = {f"actors_{span}d": age < span for span in spans}
    conditions["new_actors"] = (age == 0) & col("is_new")
    totals = [
        F.sum(when(condition, col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        histogram.withColumn("age", explode(sequence(lit(0), col("counts_for") - 1)))
        .groupBy(date_add("day", age).alias("event_day"))
        .agg(*totals, (F.min(age) == 0).alias("has_events"))
        .filter("has_events")
        .drop("has_events")
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention rates, with cohorts defined by each account's first active week."""
    week = week_start(col("created_at_ts")).alias("week")
    cohort_week = F.min("week").over(Window.partitionBy("actor_login"))
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    # The whole cohort is active in its first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_actors").over(Window.partitionBy("cohort_week"))
    return (
        _drop_null_actor_or_time(events)
        .select("actor_login", week)
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_actors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_actors") / col("cohort_size"))
    )


def sessionize(events: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Group each account's events into sessions, split by inactivity longer than ``gap``.

    Distributing an account across tasks takes six shuffles, so it is done only for hot keys.
    Every other account fits in one task and needs a single shuffle.
    """
    key_col, time_col = "actor_login", "created_at_ts"
    df = _drop_null_actor_or_time(events).select(key_col, time_col, "repo_name")
    is_hot = xxhash64(key_col).isin(*find_hot_keys(df, xxhash64(key_col)))
    skewed_df = with_session_start(
        materialize(df.filter(is_hot)), key_col, time_col, gap
    )
    # Each task buffers these rows in two sorts at once, so use twice the usual partition count.
    non_skewed_df = df.filter(~is_hot).repartition(
        2 * get_shuffle_partitions(df.sparkSession), key_col
    )
    non_skewed_df = with_session_start(
        non_skewed_df, key_col, time_col, gap, has_hot_keys=False
    )
    return _aggregate_skewed_sessions(skewed_df).union(
        _totals_within_tasks(non_skewed_df)
    )


def find_peak_bursts(
    events: DataFrame, span: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find each account's peak event count in a sliding ``span`` window, and that window's end."""
    return (
        compute_trailing_counts(
            _drop_null_actor_or_time(events), "actor_login", "created_at_ts", span
        )
        .groupBy("actor_login")
        .agg(
            F.max("trailing_rows").alias("peak_events"),
            most_frequent("created_at_ts", "trailing_rows").alias("peak_at"),
            F.sum("rows").alias("events"),
        )
    )


def _aggregate_skewed_sessions(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per session, supporting sessions of any size."""
    return rows.groupBy(*_SESSION_KEYS).agg(
        F.max("created_at_ts").alias("session_end"),
        count("*").alias("events"),
        count_distinct("repo_name").alias("repos"),
    )


def _totals_within_tasks(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per session, for input already partitioned by account.

    A distinct count would build four hash tables per task; this needs only one sort.
    """
    repo_window = Window.partitionBy(*_SESSION_KEYS).orderBy(
        asc_nulls_last("repo_name")
    )
    session_window = repo_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The dense rank of a session's last row is its distinct repo count, after excluding null.
    repo_count = dense_rank().over(repo_window) - isnull("repo_name").cast("long")
    return (
        rows.select(
            *_SESSION_KEYS,
            F.max("created_at_ts").over(session_window).alias("session_end"),
            count("*").over(session_window).alias("events"),
            repo_count.alias("repos"),
            row_number().over(repo_window).alias("position"),
        )
        .filter(col("position") == col("events"))
        .drop("position")
    )


def _drop_null_actor_or_time(events: DataFrame) -> DataFrame:
    return events.dropna(subset=["actor_login", "created_at_ts"])
