"""A rollup table of hourly event counts, kept in sync with staging."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedhouse import schemas
from feedhouse.functions.times import date_of
from feedhouse.operators.merge import add_to_counts, read_matching_rows
from feedhouse.sources.tables import Table
from feedhouse.sources.workspace import materialize

_GROUP_COLUMNS = ["event_hour", "event_type"]


def rollup_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the output of :func:`hourly_counts`."""
    return Table(spark, path, schemas.HOURLY_COUNTS, "day")


def hourly_counts(staged: DataFrame) -> DataFrame:
    """Count staged rows by hour and event type, excluding rows where either is null."""
    return _sum_counts(staged.withColumn("events", lit(1)))


def refresh_rollup(
    rollup: Table, staging: Table, batch: DataFrame, run_time: datetime
) -> DataFrame:
    """Update the rollup for a batch that is about to be merged, and return the changed counts.

    Batch rows are added and staged rows with matching ids are subtracted, so no hour is recounted.
    A run that fails before the staging merge can safely be retried with the same ``run_time``.
    """
    retractions = read_matching_rows(staging, batch, "event_id").select(
        *_GROUP_COLUMNS, lit(-1).alias("events")
    )
    deltas = _sum_counts(retractions.union(batch.select(*_GROUP_COLUMNS, lit(1))))
    changes = add_to_counts(rollup, deltas, "events", run_time.isoformat(), materialize)
    return changes.drop("day").withColumnsRenamed(
        {"old": "old_events", "new": "new_events"}
    )


def _sum_counts(df: DataFrame) -> DataFrame:
    counts = (
        df.dropna(subset=_GROUP_COLUMNS)
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.sum("events").alias("events"))
    )
    null_run_id = lit(None).cast("string")
    return counts.withColumns(
        {"updated_by": null_run_id, "day": date_of(col("event_hour"))}
    )
