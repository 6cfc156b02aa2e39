"""The gold job: update staging, then the three dimensions, then the fact table.

Each model is fully rebuilt if its table does not exist or no lookback is given. Otherwise the rows
in the lookback window are upserted by key (delete+insert).

Set ``by_day`` only if the source is partitioned by an ``event_date`` that matches the date of each
row's timestamp, as silver is. This enables partition pruning.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from feedhouse.functions.times import as_utc, timestamp_literal
from feedhouse.operators import star
from feedhouse.operators.joins import lookup_join
from feedhouse.operators.merge import delete_insert, merge_keys
from feedhouse.plans.lakehouse import Warehouse
from feedhouse.session import run_concurrently
from feedhouse.sources.tables import Table
from feedhouse.sources.workspace import ScratchSpace


@dataclass(frozen=True)
class Lookback:
    """Lookback windows for an incremental run. Neither window has an upper bound.

    An event that arrives more than ``hours`` late is not loaded into staging or the fact table;
    use :func:`backfill_facts` to recover it.
    """

    run_time: datetime
    hours: int = 1
    days: int = 1

    @property
    def first_time(self) -> datetime:
        """Start of the lookback window for staging and the fact table."""
        run_hour = as_utc(self.run_time).replace(minute=0, second=0, microsecond=0)
        return run_hour - timedelta(hours=self.hours)

    @property
    def first_day(self) -> date:
        """Start of the lookback window for the actor and repository dimensions."""
        return as_utc(self.run_time).date() - timedelta(days=self.days)

    def recent_events(self, events: DataFrame, *, by_day: bool = False) -> DataFrame:
        """Return the events created at or after ``first_time``."""
        if by_day:
            events = events.filter(col("event_date") >= self.first_time.date())
        return events.filter(col("created_at_ts") >= timestamp_literal(self.first_time))


def run_gold(
    source: DataFrame,
    warehouse: Warehouse,
    lookback: Lookback | None = None,
    *,
    by_day: bool = False,
) -> None:
    """Update all five models from the flattened events in ``source``."""
    update_staging(source, warehouse.staging, lookback, by_day=by_day)
    update_star_schema(warehouse.staging.read(), warehouse, lookback)


def update_staging(
    source: DataFrame,
    staging: Table,
    lookback: Lookback | None = None,
    *,
    by_day: bool = False,
) -> None:
    """Rebuild the staging table, or upsert the lookback window into it."""
    if lookback and staging.exists():
        recent_events = lookback.recent_events(source, by_day=by_day)
        delete_insert(staging, star.build_staging_rows(recent_events), "event_id")
    else:
        staging.overwrite(star.build_staging_rows(source), rebalance=not by_day)


def update_star_schema(
    staged: DataFrame,
    warehouse: Warehouse,
    lookback: Lookback | None = None,
    *,
    names: bool = True,
) -> None:
    """Update the dimensions concurrently, then the facts. ``names=False`` skips actors and repos.

    Spark cannot skip files on a TIMESTAMP_NTZ filter, and a row's stored day may not match its
    timestamp. An incremental run therefore scans two staging columns once, to find both the event
    types and the partitions that contain recent rows.
    """
    is_incremental = lookback is not None and warehouse.facts.exists()

    def rebuild_types_and_get_batch() -> DataFrame:
        if not is_incremental:
            rebuild_event_types(staged, warehouse.event_types)
            return staged
        is_recent = (
            col("created_at_ts") >= timestamp_literal(lookback.first_time)
        ).alias("is_recent")
        with ScratchSpace(warehouse.spark) as scratch:
            types_by_day = scratch.keep(
                staged.select("event_type", "event_day", is_recent).distinct()
            )
            rebuild_event_types(types_by_day, warehouse.event_types)
            recent_partitions = warehouse.staging.partitions_of(
                types_by_day.filter("is_recent")
            )
        return lookback.recent_events(
            staged.filter(warehouse.staging.in_partitions(recent_partitions))
        )

    name_dimensions = (warehouse.actors, warehouse.repos)
    update_tasks = (
        partial(update_names, staged, table, lookback)
        for table in name_dimensions
        if names
    )
    batch, *_ = run_concurrently(
        warehouse.spark, rebuild_types_and_get_batch, *update_tasks
    )
    facts = star.build_fact_rows(
        batch, *map(Table.read, (*name_dimensions, warehouse.event_types))
    )
    if is_incremental:
        delete_insert(warehouse.facts, facts, "event_id")
    else:
        # Staging is already partitioned by day, and dimensions built from it join without a shuffle.
        warehouse.facts.overwrite(facts, rebalance=False)


def merge_events(
    events: DataFrame, warehouse: Warehouse, deleted: DataFrame | None = None
) -> None:
    """Upsert flattened events of any age into all five models and remove the ids in ``deleted``.

    Dimension keys are never removed. Only the day partitions for these ids are read or written.
    """
    staged = star.build_staging_rows(events)
    event_types = warehouse.event_types
    deleted_ids = (
        None if deleted is None else deleted.select(col("id").alias("event_id"))
    )
    all_types = staged.select("event_type").union(
        event_types.recovered_rows().select("event_type")
    )
    run_concurrently(
        warehouse.spark,
        lambda: delete_insert(
            warehouse.staging, staged, "event_id", deleting=deleted_ids
        ),
        lambda: merge_keys(warehouse.actors, staged, "actor_login"),
        lambda: merge_keys(warehouse.repos, staged, "repo_name"),
        lambda: rebuild_event_types(all_types, event_types),
    )
    delete_insert(
        warehouse.facts,
        star.build_facts_from_source(events),
        "event_id",
        deleting=deleted_ids,
    )


def merge_loads(
    source: DataFrame,
    warehouse: Warehouse,
    until: datetime,
    after: datetime = datetime.min,
) -> None:
    """Merge all rows loaded since the stored high-water mark, regardless of event time.

    Filtering on ``loaded_at`` instead of event time picks up late-arriving events and loads missed
    by a skipped run. ``after`` applies only to the first run. If an id was loaded several times,
    its latest load is used, as if the loads had been merged in order.
    """
    loaded_at = col("loaded_at")
    after = (
        warehouse.merged_loads.recovered_rows().agg(F.max("loaded_until")).first()[0]
        or after
    )
    with ScratchSpace(warehouse.spark) as scratch:
        in_load_window = (loaded_at > timestamp_literal(after)) & (
            loaded_at <= timestamp_literal(until)
        )
        new_rows = scratch.keep(source.filter(in_load_window))
        load_time_aggs = F.min(loaded_at).alias("first_load"), F.max(loaded_at).alias(
            "last_load"
        )
        reloaded_ids = (
            new_rows.groupBy("id")
            .agg(*load_time_aggs)
            .filter(col("first_load") < col("last_load"))
        )
        with_load_times = lookup_join(
            new_rows, scratch.keep(reloaded_ids), "id", "left"
        )
        merge_events(
            with_load_times.filter(loaded_at == coalesce("last_load", loaded_at)),
            warehouse,
        )
        # Record the latest load time seen, not the run time: a copy may still have been in progress.
        warehouse.merged_loads.revise(
            new_rows.select(F.max(loaded_at).alias("loaded_until")).dropna()
        )


def update_names(
    staged: DataFrame, dimension: Table, lookback: Lookback | None = None
) -> None:
    """Rebuild the actor or repository dimension, or merge recent keys into it."""
    (key_column,) = dimension.schema.names
    if lookback and dimension.exists():
        merge_keys(
            dimension, staged.filter(col("event_day") >= lookback.first_day), key_column
        )
    else:
        dimension.overwrite(star.build_name_dimension(staged, key_column))


def rebuild_event_types(staged: DataFrame, dimension: Table) -> None:
    """Overwrite the event type dimension, which is never updated incrementally."""
    dimension.overwrite(star.build_event_type_dimension(staged))


def catch_up_staging(
    source: DataFrame, staging: Table, runs: Iterable[Lookback]
) -> None:
    """Replay missed runs, oldest first. Each reads only the rows loaded as of its run time.

    If the table has an ``inserted_at`` column, it records the run that inserted each row.
    """

    def upsert_batch(events: DataFrame, run: Lookback) -> None:
        run_ts = timestamp_literal(run.run_time)
        batch = star.build_staging_rows(events.filter(col("loaded_at") <= run_ts))
        delete_insert(staging, batch.withColumn("inserted_at", run_ts), "event_id")

    runs = sorted(runs, key=lambda run: run.run_time)
    if runs and not staging.exists():
        upsert_batch(source, runs.pop(0))
    if not runs:
        return
    with ScratchSpace(staging.spark) as scratch:
        widest_lookback = min(runs, key=lambda run: run.first_time)
        recent_events = scratch.keep(widest_lookback.recent_events(source))
        for run in runs:
            upsert_batch(run.recent_events(recent_events), run)


def backfill_facts(
    source: DataFrame,
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    *,
    by_day: bool = False,
) -> None:
    """Backfill the fact table for a date range, first adding its actors and repos to the dimensions."""
    if first_day > last_day:
        raise ValueError(f"The first day, {first_day}, is after the last, {last_day}")
    if by_day:
        source = source.filter(col("event_date").between(first_day, last_day))
    batch = star.build_facts_from_source(source).filter(
        col("event_day").between(first_day, last_day)
    )
    run_concurrently(
        warehouse.spark,
        lambda: merge_keys(warehouse.actors, batch, "actor_login"),
        lambda: merge_keys(warehouse.repos, batch, "repo_name"),
    )
    partitions = [
        str(first_day + timedelta(offset))
        for offset in range((last_day - first_day).days + 1)
    ]
    delete_insert(warehouse.facts, batch, "event_id", replacing=partitions)
