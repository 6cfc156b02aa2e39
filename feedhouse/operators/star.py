"""DataFrame transformations for the gold models: staging, three dimensions and the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode_outer,
    lit,
)

from feedhouse import schemas
from feedhouse.functions.event_types import category_of, fact_category
from feedhouse.functions.times import date_of, hour_floor
from feedhouse.operators.joins import fits_broadcast, lookup_join
from feedhouse.operators.merge import find_missing_or_duplicate_keys
from feedhouse.sources.workspace import materialize


def build_staging_rows(source: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Rename source columns and derive each event's day and hour, without dropping any rows."""
    event_time = col("created_at_ts")
    return source.select(
        col("id").alias("event_id"),
        col("type").alias("event_type"),
        "actor_login",
        "repo_name",
        event_time,
        date_of(event_time).alias("event_day"),
        hour_floor(event_time).alias("event_hour"),
        *passthrough_cols,
    )


def build_name_dimension(staging: DataFrame, name_col: str) -> DataFrame:
    """Return the distinct non-null values of ``actor_login`` or ``repo_name``."""
    return staging.select(name_col).filter(col(name_col).isNotNull()).distinct()


def build_event_type_dimension(staging: DataFrame) -> DataFrame:
    """Return each distinct event type in staging, including null, with its category."""
    event_types = staging.select("event_type").distinct()
    return event_types.withColumn("event_category", category_of(col("event_type")))


def build_fact_rows(
    staging: DataFrame, actors: DataFrame, repos: DataFrame, event_types: DataFrame
) -> DataFrame:
    """Left-join staged events with the three dimensions.

    Names and the category come from the dimensions, so they are null for late-arriving dimension
    rows. Duplicate dimension keys fan out the matching events.
    """
    joined = _join_name_dimension(staging, staging, actors, "actor_login")
    joined = _join_name_dimension(joined, staging, repos, "repo_name")
    return lookup_join(joined, event_types, "event_type", "left").select(
        *schemas.FACTS.names
    )


def build_facts_from_source(source: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build fact rows directly from the source, equivalent to joining complete dimensions."""
    category = fact_category(col("event_type"))
    staging = build_staging_rows(source, *passthrough_cols).withColumn(
        "event_category", category
    )
    return staging.select(*schemas.FACTS.names, *passthrough_cols)


def _join_name_dimension(
    df: DataFrame, staging: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    """Left-join a single-column dimension, taking ``join_key`` from the dimension side."""
    if fits_broadcast(dimension):
        broadcast_dim = broadcast(dimension.withColumn("found", col(join_key)))
        return (
            df.join(broadcast_dim, join_key, "left")
            .drop(join_key)
            .withColumnRenamed("found", join_key)
        )

    # The join only affects events whose key is missing or duplicated in the dimension. A healthy
    # warehouse has no such keys, so looking up only those avoids shuffling all events.
    invalid_keys = materialize(
        find_missing_or_duplicate_keys(staging, dimension, join_key)
    )
    match_count = coalesce(col("matches"), lit(1)).cast("int")
    joined = lookup_join(df, invalid_keys, join_key, "left")
    return joined.withColumn(
        join_key, explode_outer(array_repeat(join_key, match_count))
    ).drop("matches")
