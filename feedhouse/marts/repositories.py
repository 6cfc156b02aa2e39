"""Repository and owner marts built from flattened events. Input rows are not deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    grouping,
    lag,
    least,
    lit,
    max_by,
    when,
)

from feedhouse.functions.event_types import CATEGORIES, CATEGORY_TYPES, category_of
from feedhouse.functions.names import owner_of
from feedhouse.functions.times import date_of, week_start
from feedhouse.operators.ranking import top_n_per_group
from feedhouse.operators.sequences import with_nearest_markers


def compute_daily_activity(events: DataFrame) -> DataFrame:
    """Count actors and events by category per repository and day, with a running event total."""
    category_counts = [
        count_if(col("event_category") == category).alias(f"{category.lower()}_events")
        for category in CATEGORIES
    ]
    cumulative_window = Window.partitionBy("repo_name").orderBy("event_day")
    return (
        _categorize_events(events)
        .groupBy("repo_name", "event_day")
        .agg(
            *category_counts,
            count_distinct("actor_login").alias("actors"),
            F.sum(count("*")).over(cumulative_window).alias("events_to_date"),
        )
    )


def rank_busiest_repos(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` repositories by event count per day and category."""
    keys = ["event_day", "event_category"]
    counts = (
        _categorize_events(events)
        .groupBy(*keys, "repo_name")
        .agg(count("*").alias("events"))
    )
    ranked = top_n_per_group(counts, keys, [desc("events"), "repo_name"], top_n)
    return ranked.select(*keys, "place", "repo_name", "events")


def rank_trending_repos(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's ``top_n`` repositories by week-over-week gain in distinct actors."""
    weekly_counts = (
        events.dropna(subset=["actor_login", "repo_name", "created_at_ts"])
        .groupBy("repo_name", week_start(col("created_at_ts")).alias("week_start"))
        .agg(count_distinct("actor_login").alias("actors"))
    )
    repo_window = Window.partitionBy("repo_name").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(repo_window)) == 7
    )
    previous_actors = when(
        is_consecutive_week, lag("actors").over(repo_window)
    ).otherwise(0)
    growing_repos = (
        weekly_counts.withColumn("previous_actors", previous_actors)
        .withColumn("gain", col("actors") - col("previous_actors"))
        .filter(col("gain") > 0)
    )
    ranked = top_n_per_group(
        growing_repos, ["week_start"], [desc("gain"), "repo_name"], top_n
    )
    return ranked.select(
        "week_start", "place", "repo_name", "actors", "previous_actors", "gain"
    )


def rollup_by_owner(events: DataFrame) -> DataFrame:
    """Count events, repositories and exact distinct actors per repository, per owner and overall.

    The rollup runs on distinct (repository, actor) pairs, plus one row per repository. Summing
    those rows avoids a second distinct count, which would triple the rows to shuffle.
    """
    repo_events = events.filter(col("repo_name").isNotNull())
    pair_counts = repo_events.groupBy("repo_name", "actor_login").agg(
        count("*").alias("events")
    )
    repos = repo_events.select("repo_name").distinct().withColumn("repos", lit(1))
    level = (
        when(grouping("owner") == 1, "all")
        .when(grouping("repo_name") == 1, "owner")
        .otherwise("repo")
    )
    rollup = (
        pair_counts.unionByName(repos, allowMissingColumns=True)
        .withColumn("owner", owner_of(col("repo_name")))
        .rollup("owner", "repo_name")
        .agg(
            level.alias("level"),
            F.sum("events").alias("events"),
            F.sum("repos").alias("repos"),
            count_distinct("actor_login").alias("actors"),
        )
        .select("level", "owner", "repo_name", "events", "repos", "actors")
    )
    # Spark's rollup omits the grand total row on empty input, so add it explicitly.
    zero_count = repo_events.select(count("*").alias("events")).filter(
        col("events") == 0
    )
    fallback = zero_count.select(
        lit("all"), lit(None), lit(None), "events", lit(0), lit(0)
    )
    return rollup.union(fallback)


def compute_contributor_concentration(events: DataFrame) -> DataFrame:
    """Compute the top actor's share of code events and the core actor count per repository.

    Core actors are the smallest set of actors that accounts for at least half of the code events.
    """
    # Group actors with the same event count into one tier. A repository with n events has fewer
    # than sqrt(2n) tiers regardless of its actor count, so sorting them is cheap.
    tiers = (
        events.dropna(subset=["actor_login", "repo_name"])
        .filter(col("type").isin(*CATEGORY_TYPES["Code"]))
        .groupBy("repo_name", "actor_login")
        .agg(count("*").alias("each"))
        .groupBy("repo_name", "each")
        .agg(count("*").alias("actors"), F.min("actor_login").alias("first_actor"))
        .withColumn("events", col("each") * col("actors"))
    )
    repo_window = Window.partitionBy("repo_name")
    preceding_sum = F.sum("events").over(repo_window.orderBy(desc("each"))) - col(
        "events"
    )
    actors_needed = ceil(
        (F.sum("events").over(repo_window) / 2 - preceding_sum) / col("each")
    )
    return (
        tiers.withColumn(
            "in_core", greatest(lit(0), least(actors_needed, col("actors")))
        )
        .groupBy("repo_name")
        .agg(
            F.sum("events").alias("events"),
            F.sum("actors").alias("actors"),
            max_by("first_actor", "each").alias("top_actor"),
            (F.max("each") / F.sum("events")).alias("top_share"),
            F.sum("in_core").alias("core_actors"),
        )
    )


def compute_release_intervals(events: DataFrame) -> DataFrame:
    """Return each release with the previous release time and the number of pushes in between."""
    is_release = col("type") == "ReleaseEvent"
    pusher = when(~is_release, col("actor_login")).alias("pusher")
    timeline = (
        events.dropna(subset=["repo_name", "created_at_ts"])
        .filter(col("type").isin("PushEvent", "ReleaseEvent"))
        .groupBy("repo_name", "created_at_ts", is_release.alias("is_release"), pusher)
        .agg(count_if(~is_release).alias("pushes"))
    )
    return (
        with_nearest_markers(timeline, "repo_name", "created_at_ts", col("is_release"))
        .filter(col("next_mark").isNotNull())
        .groupBy("repo_name", col("next_mark").alias("released_at"))
        .agg(
            F.max("previous_mark").alias("previous_release_at"),
            F.sum("pushes").alias("pushes"),
            count_distinct("pusher").alias("pushers"),
        )
    )


def _categorize_events(events: DataFrame) -> DataFrame:
    return events.dropna(subset=["type", "repo_name", "created_at_ts"]).withColumns(
        {
            "event_day": date_of(col("created_at_ts")),
            "event_category": category_of(col("type")),
        }
    )
