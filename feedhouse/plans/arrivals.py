"""Incremental merge of newly landed files into silver, including files that replace an hour.

When an hour is re-ingested, the events from its old file are retracted, and each affected id falls
back to its preferred version in any other file. To avoid re-parsing bronze, all valid event
versions are stored with their source file in a companion table to silver, the copies table.
"""

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, regexp_extract

from feedhouse import schemas
from feedhouse.operators import cleaning
from feedhouse.operators.merge import apply_changes, read_matching_rows
from feedhouse.plans import gold
from feedhouse.plans.checks import BRONZE_GATE
from feedhouse.plans.lakehouse import Warehouse
from feedhouse.plans.silver import change_kind, compute_validated_changes
from feedhouse.session import run_concurrently
from feedhouse.sources.locations import Location
from feedhouse.sources.tables import StagedWrite, Table
from feedhouse.sources.workspace import ScratchSpace

_HOUR_FOLDER_PATTERN = r"/year=(\d+)/month=(\d+)/day=(\d+)/hour=\d+/"

# Called with silver changes before they are written, and again on retry if the run stops first.
ChangesCallback = Callable[[DataFrame], object]


def copies_table(silver: Table) -> Table:
    """Return the table of all valid event versions, partitioned by their hourly folder's day.

    Files outside hourly folders are never replaced.
    """
    schema = schemas.columns(
        schemas.SILVER, file=schemas.TEXT, archive_day=schemas.TEXT
    )
    return Table(
        silver.spark, f"{silver.path.rstrip('/')}.copies", schema, "archive_day", "id"
    )


def merge_files(
    batch: DataFrame, silver: Table, on_changes: ChangesCallback | None = None
) -> None:
    """Merge a batch from :func:`feedhouse.sources.bronze.stream_records` into silver.

    The result matches a full refresh. Both quality gates must pass first. The copies table is
    committed last so that a retried batch retracts the same ids.
    """
    copies = copies_table(silver)
    with ScratchSpace(silver.spark) as scratch, StagedWrite(copies) as staged_write:
        batch = scratch.keep(batch)
        records = batch.filter(~col("is_blank"))
        candidates = cleaning.filter_valid_events(records, "file")
        archive_day = concat_ws(
            "-", *(regexp_extract("file", _HOUR_FOLDER_PATTERN, n) for n in (1, 2, 3))
        )
        replaced_files, *_ = run_concurrently(
            silver.spark,
            lambda: _find_replaced_files(copies, batch),
            lambda: BRONZE_GATE.enforce(records),
            lambda: staged_write.draft.append(
                candidates.withColumn("archive_day", archive_day), rebalance=False
            ),
        )

        retracted_ids, affected_days = None, set(replaced_files.values())
        if replaced_files:
            is_replaced = col("file").isin(*replaced_files)
            existing_rows = copies.read().filter(copies.in_partitions(affected_days))
            retracted_ids = scratch.keep(existing_rows.filter(is_replaced).select("id"))
            fallback_rows = read_matching_rows(copies, retracted_ids, "id").filter(
                ~is_replaced
            )
            candidates = scratch.keep(
                candidates.unionByName(fallback_rows.select(*candidates.columns))
            )
            staged_write.draft.append(existing_rows.filter(~is_replaced))

        changes = compute_validated_changes(
            silver, candidates, scratch.keep, retracted_ids
        )
        if on_changes:
            on_changes(changes)
        apply_changes(silver, changes, "id")
        staged_write.commit(replacing=affected_days)


def carry_to_gold(changes: DataFrame, warehouse: Warehouse) -> None:
    """Propagate silver changes to the gold models, regardless of event age."""
    is_deleted = col("is_deleted")
    gold.merge_events(
        changes.filter(~is_deleted), warehouse, deleted=changes.filter(is_deleted)
    )


def fact_changes(changes: DataFrame) -> DataFrame:
    """Map silver changes to fact changes, using the new row, or the previous row for deletes."""

    def current_or_previous(column: str) -> Column:
        return coalesce(column, f"previous.{column}")

    return changes.select(
        col("id").alias("event_id"),
        change_kind(),
        current_or_previous("type").alias("event_type"),
        *(
            current_or_previous(name).alias(name)
            for name in ("actor_login", "repo_name", "created_at_ts")
        ),
        col("previous.event_date").alias("previous_event_day"),
    )


def _find_replaced_files(copies: Table, batch: DataFrame) -> dict[str, str]:
    """Return ``{path: archive_day}`` for deleted files in the hours that received new files.

    Only file paths are collected to the driver: those in the batch and those for the same days.
    """
    batch_files = batch.select("file").distinct().collect()
    path_matches = (re.search(_HOUR_FOLDER_PATTERN, row.file) for row in batch_files)
    day_by_hour_folder = {
        match[0]: "-".join(match.groups()) for match in path_matches if match
    }
    if not day_by_hour_folder:
        return {}
    existing_rows = copies.recovered_rows().filter(
        copies.in_partitions(set(day_by_hour_folder.values()))
    )
    return {
        file: day
        for file, day in existing_rows.select("file", "archive_day")
        .distinct()
        .collect()
        if re.search(_HOUR_FOLDER_PATTERN, file)[0] in day_by_hour_folder
        and not Location(copies.spark, unquote(file)).exists()
    }
