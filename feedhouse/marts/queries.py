"""Entry points that build each mart from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feedhouse.marts import accounts, payloads, repositories, volumes
from feedhouse.sources.inputs import load
from feedhouse.sources.tables import Table
from feedhouse.sources.workspace import new_work_path


def push_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten push payloads into one row per commit."""
    return payloads.extract_commits(load(spark, data_dir, "bronze_events"))


def issue_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's time to first comment and time to close."""
    return payloads.compute_issue_response_times(load(spark, data_dir, "bronze_events"))


def pull_request_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull request's time to first review and time to merge."""
    return payloads.compute_pull_request_cycles(load(spark, data_dir, "bronze_events"))


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's name history, to track renames in the name-keyed dimension."""
    return payloads.build_name_history(load(spark, data_dir, "bronze_events"))


def hourly_category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, actors and repositories per hour and category."""
    return volumes.count_hourly_by_category(_events(spark, data_dir))


def daily_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily repository mart and return it."""
    mart = repositories.compute_daily_activity(_events(spark, data_dir))
    return _materialize_by_day(mart, "daily_repo_activity")


def top_repos_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 repositories by event count per day and category."""
    return repositories.rank_busiest_repos(_events(spark, data_dir))


def owner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity to repository, owner and grand total levels."""
    return repositories.rollup_by_owner(_events(spark, data_dir))


def trending_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 20 repositories by week-over-week gain in actors."""
    return repositories.rank_trending_repos(_events(spark, data_dir))


def contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each repository's code activity is among its top contributors."""
    return repositories.compute_contributor_concentration(_events(spark, data_dir))


def release_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release with the previous release time and the number of pushes in between."""
    return repositories.compute_release_intervals(_events(spark, data_dir))


def actor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actor dimension enriched with each account's activity metrics."""
    return accounts.build_profiles(_events(spark, data_dir))


def active_actors_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 1-day, 7-day and 28-day active accounts and new accounts per day."""
    return accounts.count_rolling_active(_events(spark, data_dir))


def actor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly account retention, with cohorts defined by first active week."""
    return accounts.compute_weekly_retention(_events(spark, data_dir))


def actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's events, splitting on inactivity gaps of over 30 minutes."""
    return accounts.sessionize(_events(spark, data_dir))


def actor_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's peak 10-minute window, to detect event spikes and automation."""
    return accounts.find_peak_bursts(_events(spark, data_dir))


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events, actors and repositories per day."""
    return volumes.estimate_daily_distinct_counts(_events(spark, data_dir))


def approx_rolling_repo_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate each repository's 7-day actors from them alone."""
    sketches = volumes.build_daily_actor_sketches(_events(spark, data_dir))
    return volumes.estimate_rolling_actors(
        _materialize_by_day(sketches, "actor_sketches")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which accounts and repositories have at least 0.5% of all events."""
    return volumes.find_heavy_hitters(_events(spark, data_dir))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "warehouse_events")


def _materialize_by_day(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    return (
        Table(spark, new_work_path(spark, name), df.schema, "event_day")
        .overwrite(df)
        .read()
    )
