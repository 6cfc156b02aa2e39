"""Audits of the landed bronze records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from feedhouse.functions.names import clean_name
from feedhouse.functions.times import HOUR, time_bucket_index, time_bucket_start
from feedhouse.operators.cleaning import flatten, reject_reason

_BASELINE_DAYS = 7


def build_cleaning_funnel(records: DataFrame) -> DataFrame:
    """Count records by cleaning outcome per archive hour, along with new ids and late records."""
    reason = col("reason")
    is_valid = reason.isNull()
    is_late = col("created_at_ts") < col("archive_hour")
    count_conditions = {
        "records": lit(True),
        "incomplete": reason != "disallowed_type",
        "disallowed": reason == "disallowed_type",
        "passing": is_valid,
    }
    per_id_df = (
        flatten(records)
        .withColumn("reason", reject_reason())
        .groupBy("archive_hour", when(is_valid, col("id")).alias("passing_id"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            count_if(is_valid & is_late).alias("late"),
        )
    )

    # After aggregation, each id has at most one row per hour regardless of duplicates.
    first_hour = F.min("archive_hour").over(Window.partitionBy("passing_id"))
    new_id = when(col("archive_hour") == first_hour, col("passing_id"))
    return (
        per_id_df.withColumn("new_id", new_id)
        .groupBy("archive_hour")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            count("passing_id").alias("passing_ids"),
            count("new_id").alias("new_ids"),
            F.sum("late").alias("late"),
        )
    )


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return duplicate ids and flag those with conflicting records."""
    version = struct("type", "actor.login", "repo.name", "created_at")
    version_count = count_distinct(version)
    return (
        records.groupBy("id")
        .agg(
            count("*").alias("copies"),
            version_count.alias("versions"),
            (version_count > 1).alias("conflicting"),
            count_distinct("archive_hour").alias("files"),
            F.min("archive_hour").alias("first_hour"),
            F.max("archive_hour").alias("last_hour"),
        )
        .filter(col("copies") > 1)
    )


def find_name_collisions(records: DataFrame) -> DataFrame:
    """Return dimension keys that map to multiple raw spellings or numeric ids."""

    def build_entity(dimension: str, name_field: str) -> Column:
        return struct(
            lit(dimension).alias("dimension"),
            col(dimension)[name_field].alias("spelling"),
            col(dimension)["id"].alias("numeric_id"),
        )

    entities_df = records.select(
        inline(array(build_entity("actor", "login"), build_entity("repo", "name")))
    )
    return (
        entities_df.filter(col("spelling").isNotNull())
        .groupBy("dimension", "spelling", "numeric_id")
        .count()
        .groupBy("dimension", clean_name(col("spelling")).alias("clean_name"))
        .agg(
            count_distinct("spelling").alias("spellings"),
            count_distinct("numeric_id").alias("numeric_ids"),
            F.sum("count").alias("records"),
        )
        .filter((col("spellings") > 1) | (col("numeric_ids") > 1))
    )


def detect_volume_anomalies(records: DataFrame, factor: int = 3) -> DataFrame:
    """Compare hourly record counts with the median for the same hour over the previous seven days.

    An hour is a ``drop`` below ``baseline / factor`` and a ``spike`` above ``baseline * factor``.
    """
    counts_df = records.groupBy("archive_hour").agg(count("*").alias("records"))
    hour = time_bucket_index(col("archive_hour"), HOUR)
    hour_spine_df = counts_df.select(
        explode(sequence(F.min(hour), F.max(hour))).alias("hour")
    )
    zero_filled_df = (
        counts_df.union(
            hour_spine_df.select(time_bucket_start(col("hour"), HOUR), lit(0))
        )
        .groupBy("archive_hour")
        .agg(F.sum("records").alias("records"))
    )

    hour_of_day_window = Window.partitionBy(F.hour("archive_hour")).orderBy(
        "archive_hour"
    )
    prior_counts = sort_array(
        collect_list("records").over(
            hour_of_day_window.rowsBetween(-_BASELINE_DAYS, -1)
        )
    )
    median = when(
        size(prior_counts) == _BASELINE_DAYS, prior_counts[_BASELINE_DAYS // 2]
    )
    actual = col("records")
    baseline = col("baseline")
    status = (
        when(baseline.isNull() | (baseline == 0), "unknown")
        .when(factor * actual < baseline, "drop")
        .when(actual > factor * baseline, "spike")
        .otherwise("normal")
    )
    return zero_filled_df.withColumn("baseline", median).withColumn("status", status)
