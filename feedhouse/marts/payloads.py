"""Marts built from bronze fields that silver drops: payloads and numeric repository IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, when

from feedhouse.functions.strict_json import as_integer, member, parse_json
from feedhouse.functions.times import seconds_between
from feedhouse.operators.cleaning import flatten, normalize_names
from feedhouse.operators.joins import lookup_join
from feedhouse.operators.sequences import find_value_runs
from feedhouse.sources.workspace import materialize


def extract_commits(records: DataFrame) -> DataFrame:
    """Explode push payloads into deduplicated commit rows, numbered from 1 within each push."""
    commits = member("commits", as_type="array<struct<sha: string, message: string>>")
    return (
        _parse_payloads(records, "PushEvent")
        .select(
            col("id").alias("event_id"),
            col("repo.id").alias("repo_id"),
            member("ref", as_type="string").alias("ref"),
            commits.alias("commits"),
        )
        .select(
            "event_id", "repo_id", "ref", posexplode("commits").alias("at", "commit")
        )
        .select(
            "event_id", "repo_id", "ref", (col("at") + 1).alias("commit_no"), "commit.*"
        )
        .distinct()
    )


def compute_issue_response_times(records: DataFrame) -> DataFrame:
    """Compute each issue's time from opening to first comment and to close."""
    action = member("action", as_type="string")
    is_comment = col("type") == "IssueCommentEvent"
    step = when(is_comment, "commented").when(action.isin("opened", "closed"), action)
    events = _parse_payloads(records, "IssuesEvent", "IssueCommentEvent")
    milestones = _aggregate_milestones(
        events.withColumns(
            {"issue_number": as_integer(member("issue", "number")), "step": step}
        ),
        "issue_number",
        first_comment_at=["commented"],
        closed_at=["closed"],
    )
    return milestones.withColumns(
        {
            "seconds_to_comment": _seconds_to_milestone("first_comment_at"),
            "seconds_to_close": _seconds_to_milestone("closed_at"),
        }
    )


def compute_pull_request_cycles(records: DataFrame) -> DataFrame:
    """Compute when each pull request was opened, first reviewed, approved, closed and merged."""
    action = member("action", as_type="string")
    is_review = col("type") != "PullRequestEvent"
    step = (
        when(
            is_review & (member("review", "state", as_type="string") == "approved"),
            "approved",
        )
        .when(is_review, "reviewed")
        .when(
            (action == "closed") & member("pull_request", "merged", as_type="boolean"),
            "merged",
        )
        .when(action.isin("opened", "closed"), action)
    )
    pull_number = as_integer(member("pull_request", "number"))
    events = _parse_payloads(records, "PullRequestEvent", "PullRequestReviewEvent")
    milestones = _aggregate_milestones(
        events.withColumns({"pull_number": pull_number, "step": step}),
        "pull_number",
        first_review_at=["reviewed", "approved"],
        approved_at=["approved"],
        closed_at=["closed", "merged"],
        merged_at=["merged"],
    )
    return milestones.withColumns(
        {
            "seconds_to_review": _seconds_to_milestone("first_review_at"),
            "seconds_to_merge": _seconds_to_milestone("merged_at"),
        }
    )


def build_name_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each repository's names and their validity periods."""
    valid_events = (
        normalize_names(flatten(records))
        .dropna(subset=["repo_id", "created_at_ts"])
        .filter(col("repo_name") != "")
    )
    return find_value_runs(
        valid_events, "repo_id", "created_at_ts", "repo_name"
    ).select(
        "repo_id",
        col("run_no").cast("int").alias("version_no"),
        "repo_name",
        col("run_start").alias("valid_from"),
        col("run_end").alias("valid_to"),
    )


def _parse_payloads(records: DataFrame, *event_types: str) -> DataFrame:
    return parse_json(records.filter(col("type").isin(*event_types)), "payload").filter(
        "is_json"
    )


def _aggregate_milestones(
    events: DataFrame, number_col: str, **milestones: list[str]
) -> DataFrame:
    """Return when each issue or pull request opened and first reached each milestone thereafter."""
    keys = ["repo_id", number_col]
    step = col("step")
    event_time = col("created_at_ts")
    events = materialize(flatten(events).select(*keys, step, event_time).dropna())
    opened = (
        events.filter(step == "opened")
        .groupBy(*keys)
        .agg(F.min(event_time).alias("opened_at"))
    )
    milestone_aggs = [
        F.min(
            when(step.isin(steps) & (event_time >= col("opened_at")), event_time)
        ).alias(name)
        for name, steps in milestones.items()
    ]
    return (
        lookup_join(events, opened, keys)
        .groupBy(*keys, "opened_at")
        .agg(*milestone_aggs)
    )


def _seconds_to_milestone(milestone_col: str) -> Column:
    return seconds_between(col("opened_at"), col(milestone_col))
