"""Cleaning rules that transform bronze records into silver events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from feedhouse import schemas
from feedhouse.functions.evaluation import compute_once
from feedhouse.functions.event_types import SILVER_TYPES
from feedhouse.functions.names import clean_name
from feedhouse.functions.times import date_of, parse_time
from feedhouse.operators.versions import DeduplicationRule

# Keep the earliest record for each id; the other columns only break ties.
EARLIEST_COPY = DeduplicationRule(
    "id", ("created_at_ts", "type", "actor_login", "repo_name"), F.min
)

# Required columns, each mapped to the rejection reason used when it is null.
_NULL_REASONS = {
    "id": "null_id",
    "actor_login": "null_actor",
    "repo_name": "null_repo",
    "created_at_ts": "bad_time",
    "type": "null_type",
}


def flatten(records: DataFrame) -> DataFrame:
    """Flatten the actor and repo structs and parse the timestamp, without cleaning any values."""
    flat_df = records.withColumns(
        {
            "actor_id": col("actor.id"),
            "actor_login": col("actor.login"),
            "repo_id": col("repo.id"),
            "repo_name": col("repo.name"),
        }
    )
    return compute_once(
        flat_df.drop("actor", "repo"), created_at_ts=parse_time(col("created_at"))
    )


def drop_incomplete(events: DataFrame) -> DataFrame:
    """Drop events with a null id, type, name or parsed timestamp. Empty strings are allowed."""
    return events.dropna(subset=[*_NULL_REASONS])


def keep_allowed_types(events: DataFrame) -> DataFrame:
    """Keep events whose type exactly matches one of the types allowed in silver."""
    return events.filter(col("type").isin(*SILVER_TYPES))


def normalize_names(events: DataFrame) -> DataFrame:
    """Lowercase ``actor_login`` and ``repo_name`` and trim leading and trailing spaces."""
    return events.withColumns(
        {name: clean_name(col(name)) for name in ("actor_login", "repo_name")}
    )


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the ``event_date`` partition column to flattened events."""
    return events.withColumn("event_date", date_of(col("created_at_ts")))


def filter_valid_events(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert complete records of an allowed type to silver rows, without deduplicating."""
    events = normalize_names(drop_incomplete(flatten(keep_allowed_types(records))))
    return with_event_date(events).select(*schemas.SILVER.names, *passthrough_cols)


def clean_events(records: DataFrame) -> DataFrame:
    """Convert complete bronze records of an allowed type to silver rows, deduplicated by id.

    Filtering runs before deduplication, so an invalid duplicate never displaces a valid record
    and dropped records are never shuffled.
    """
    return EARLIEST_COPY.choose(filter_valid_events(records))


def reject_reason() -> Column:
    """Return the first rule a flattened event violates, or null if it is valid for silver."""
    null_checks = [when(isnull(name), reason) for name, reason in _NULL_REASONS.items()]
    return coalesce(
        *null_checks, when(~col("type").isin(*SILVER_TYPES), "disallowed_type")
    )


def get_rejected_events(records: DataFrame) -> DataFrame:
    """Return every record that :func:`clean_events` drops, with its rejection ``reason``."""
    events = normalize_names(flatten(records)).select(*schemas.FLAT_EVENT.names)
    invalid_df = events.withColumn("reason", reject_reason()).filter(
        col("reason").isNotNull()
    )
    duplicates = EARLIEST_COPY.losers(
        filter_valid_events(records).select(*events.columns)
    )
    return invalid_df.union(duplicates.withColumn("reason", lit("duplicate")))
