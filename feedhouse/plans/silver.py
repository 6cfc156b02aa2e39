"""Silver layer jobs: full refresh from bronze, incremental merge, and quarantine of rejects."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from feedhouse import schemas
from feedhouse.operators import cleaning
from feedhouse.operators.merge import apply_changes, compute_version_changes
from feedhouse.plans.checks import BRONZE_GATE, SILVER_GATE
from feedhouse.sources import bronze
from feedhouse.sources.tables import WHOLE_TABLE, StagedWrite, Table
from feedhouse.sources.workspace import Materializer, ScratchSpace, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverSummary:
    """Counts of bronze records read and events written to silver."""

    records_read: int
    records_kept: int


def refresh_silver(bronze_path: str, silver: Table) -> SilverSummary:
    """Rebuild the silver table from all bronze files."""
    return replace_silver(bronze.read_records(silver.spark, bronze_path), silver)


def replace_silver(records: DataFrame, silver: Table) -> SilverSummary:
    """Overwrite silver with the cleaned records, leaving it unchanged if a quality gate fails.

    The records are read once and the events written once. Records reread after an executor is lost
    are counted again in ``records_read``.
    """
    with StagedWrite(silver) as staged_write:
        records_read = BRONZE_GATE.enforce_during(
            records, lambda df: staged_write.draft.overwrite(cleaning.clean_events(df))
        )
        events = staged_write.draft.read()
        summary = SilverSummary(records_read, records_kept=SILVER_GATE.enforce(events))
        staged_write.commit(replacing=[WHOLE_TABLE])
    log.info("Replaced %s: %s", silver.path, summary)
    return summary


def merge_into_silver(
    records: DataFrame, silver: Table, keep: Materializer = materialize
) -> DataFrame:
    """Upsert new records so that silver matches a full refresh, and return the changed rows.

    Silver already holds the best version of each id, so older bronze records need not be reread.
    This assumes no record was retracted; :mod:`feedhouse.plans.arrivals` handles replaced hours.
    Both quality gates must pass before silver is modified. ``change_kind`` is ``inserted`` or
    ``replaced``, the latter with a ``previous_event_date``; ``keep`` materializes these changes.
    """
    with ScratchSpace(silver.spark) as scratch:
        # A Parquet copy without payloads lets validation and the merge share one JSON scan.
        unused_columns = set(records.columns) - set(schemas.BRONZE_RECORD.names)
        records = scratch.keep(records.drop(*unused_columns))
        BRONZE_GATE.enforce(records)
        changes = compute_validated_changes(
            silver, cleaning.filter_valid_events(records), keep
        )
    apply_changes(silver, changes, "id")
    previous_date = col("previous.event_date").alias("previous_event_date")
    return changes.select(*schemas.SILVER.names, change_kind(), previous_date)


def compute_validated_changes(
    silver: Table,
    valid_events: DataFrame,
    keep: Materializer,
    retracted: DataFrame | None = None,
) -> DataFrame:
    """Compute the changes that valid events make to silver and enforce the silver quality gate."""
    changes = keep(
        compute_version_changes(silver, valid_events, cleaning.EARLIEST_COPY, retracted)
    )
    upsert_count = SILVER_GATE.enforce(changes.filter(~col("is_deleted")))
    log.info("Found %d new or changed events for %s", upsert_count, silver.path)
    return changes


def change_kind() -> Column:
    """Label a :func:`compute_validated_changes` row as ``inserted``, ``replaced`` or ``deleted``."""
    kind = when(col("previous").isNull(), "inserted").when(col("is_deleted"), "deleted")
    return kind.otherwise("replaced").alias("change_kind")


def quarantine_rejects(records: DataFrame, path: str) -> Table:
    """Write all records rejected from silver to a table partitioned by ``reason``."""
    schema = schemas.columns(schemas.FLAT_EVENT, reason=schemas.TEXT)
    table = Table(records.sparkSession, path, schema, "reason")
    return table.overwrite(cleaning.get_rejected_events(records))
