"""Table maintenance: repair stale fact rows and compact small files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, least, when

from feedhouse.functions.evaluation import estimate_size_bytes
from feedhouse.functions.event_types import fact_category
from feedhouse.functions.times import date_of, hour_floor
from feedhouse.operators.joins import lookup_join
from feedhouse.operators.key_ranges import filter_by_key_ranges
from feedhouse.sources.tables import Partition, Table
from feedhouse.sources.workspace import ScratchSpace

_NAME_COLUMNS = ("actor_login", "repo_name")
_TARGET_FILE_BYTES = 128 << 20


def repair_facts(facts: Table, staged: DataFrame) -> set[Partition]:
    """Repair facts affected by lagging dimensions or outdated rules; return the rewritten partitions.

    Category, day and hour are recomputed, which may move a row to another partition. A null name
    is filled from staging if all non-null staged values for the event agree. No rows are dropped.
    """
    existing_facts = facts.recovered_rows()
    repair_exprs = {
        **{name: coalesce(name, f"staged_{name}") for name in _NAME_COLUMNS},
        "event_category": fact_category(col("event_type")),
        "event_day": date_of(col("created_at_ts")),
        "event_hour": hour_floor(col("created_at_ts")),
    }
    is_up_to_date = least(
        *(col(name).eqNullSafe(expr) for name, expr in repair_exprs.items())
    )
    has_null_name = greatest(*map(isnull, _NAME_COLUMNS))

    with ScratchSpace(facts.spark) as scratch:
        incomplete_facts = scratch.keep(existing_facts.filter(has_null_name))
        staged_candidates = filter_by_key_ranges(staged, incomplete_facts, "event_id")
        name_lookup = scratch.keep(
            lookup_join(staged_candidates, incomplete_facts, "event_id", "left_semi")
            .groupBy("event_id")
            .agg(
                *(
                    _single_value_or_null(name).alias(f"staged_{name}")
                    for name in _NAME_COLUMNS
                )
            )
        )
        enriched_facts = lookup_join(incomplete_facts, name_lookup, "event_id", "left")
        all_facts = existing_facts.filter(~has_null_name).unionByName(
            enriched_facts, allowMissingColumns=True
        )
        stale_partitions = facts.partitions_of(all_facts.filter(~is_up_to_date))
        if stale_partitions:
            rows_to_rewrite = all_facts.filter(facts.in_partitions(stale_partitions))
            facts.revise(
                rows_to_rewrite.withColumns(repair_exprs), replacing=stale_partitions
            )
    return stale_partitions


def compact(
    table: Table, small_file_bytes: int = 8 << 20, tolerated: int = 4
) -> set[Partition]:
    """Compact and return the partitions that contain more than ``tolerated`` small files.

    Every merge adds a file to each partition that gets new rows, and each file slows later reads.
    """
    table.recover()
    small_files = table.files().filter(col("file_size") < small_file_bytes)
    file_counts = (
        small_files.groupBy("partition").count().filter(col("count") > tolerated)
    )
    partitions_to_compact = {row.partition for row in file_counts.collect()}
    if partitions_to_compact:
        df = table.read().filter(table.in_partitions(partitions_to_compact))
        if not table.partition_by:
            df = df.coalesce(estimate_size_bytes(df) // _TARGET_FILE_BYTES + 1)
        table.revise(df, replacing=partitions_to_compact)
    return partitions_to_compact


def _single_value_or_null(column: str) -> Column:
    return when(F.min(column) == F.max(column), F.min(column))
