"""Entry points that run the batch jobs on the tables in a data directory.

Each function runs in a new shared work directory, seeds any target tables the job needs with
copies of the stored tables, and returns the result as read back from storage.
"""

import sys
from collections.abc import Callable
from contextlib import suppress
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedhouse import schemas
from feedhouse.functions.times import HOUR, timestamp_literal
from feedhouse.operators import cleaning, contract, star
from feedhouse.plans import (
    arrivals,
    checks,
    gold,
    hourly_run,
    landing,
    maintenance,
    rollup,
    silver,
)
from feedhouse.plans.gold import Lookback
from feedhouse.plans.lakehouse import Lakehouse, Warehouse, source_table
from feedhouse.plans.warehouse_load import copy_to_warehouse
from feedhouse.session import run_concurrently
from feedhouse.sources import bronze
from feedhouse.sources.inputs import load, load_all
from feedhouse.sources.snapshots import replace_snapshot
from feedhouse.sources.tables import Table
from feedhouse.sources.workspace import materialize, create_work_folder, new_work_path
from feedhouse.streaming.layers import merge_new_files

NEXT_RUN = Lookback(run_time=datetime(2024, 6, 22, 13, 10))
START_OF_TODAY = datetime(2024, 6, 22)

_STORED_TABLES = ("staging", "actors", "repos", "facts")
_RELATION_INPUTS = {
    "source": "warehouse_events",
    "staging": "stored_staging",
    "dim_actors": "stored_actors",
    "dim_repos": "stored_repos",
    "fact": "stored_facts",
}


def land_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest accepted archive for each hour and return the landed lines."""
    bronze_path = create_work_folder(spark, "bronze")
    landing.land(*_load_archives(spark, data_dir), bronze_path)
    return landing.read_landed_lines(spark, bronze_path)


def contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download attempt's verdict and the location of its first contract violation."""
    verdicts = contract.validate_fetches(*_load_archives(spark, data_dir))
    return verdicts.drop("fetched_at", "http_status", "violation", "field")


def contract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw lines into accepted and quarantined, and return the quarantined lines."""
    lines = load(spark, data_dir, "archive_lines")
    checked_lines = landing.split_lines(
        lines, new_work_path(spark, "checked_lines")
    ).read()
    quarantined = checked_lines.filter(col("outcome") == "quarantined")
    return quarantined.select("fetch_id", "line_no", "violation", "field", "raw_line")


def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the valid records in unvalidated gzip files, skipping corrupt lines."""
    path = new_work_path(spark, "unchecked")
    load(spark, data_dir, "archive_lines").select("raw_line").write.text(
        path, compression="gzip"
    )
    flattened = cleaning.flatten(
        contract.parse_valid_records(bronze.read_lines(spark, path))
    )
    entity_columns = ("actor_id", "actor_login", "repo_id", "repo_name")
    return flattened.select(
        "id", "type", *entity_columns, "created_at", "created_at_ts"
    )


def bronze_partition_scan(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 5, 30),
    last_day: date = date(2024, 6, 12),
) -> DataFrame:
    """Read the bronze records for a date range, pruning all other partitions."""
    bronze_path = create_work_folder(spark, "bronze")
    bronze.append_records(load(spark, data_dir, "bronze_events"), bronze_path)
    return bronze.read_days(spark, bronze_path, first_day, last_day).select(
        "year",
        "month",
        "day",
        "id",
        "type",
        col("actor.login").alias("actor_login"),
        col("repo.name").alias("repo_name"),
        "created_at",
    )


def bronze_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze quality gate report for the unvalidated raw lines."""
    records = contract.extract_required_values(load(spark, data_dir, "archive_lines"))
    return checks.BRONZE_GATE.report(records).select(
        "column_name",
        col("row_count").alias("record_count"),
        col("failures").alias("null_count"),
        "passed",
    )


def silver_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver quality gate report for the warehouse source."""
    events = cleaning.with_event_date(load(spark, data_dir, "warehouse_events"))
    return checks.SILVER_GATE.report(events)


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every bronze record to the silver schema without applying cleaning rules."""
    flattened = cleaning.flatten(load(spark, data_dir, "bronze_events"))
    return cleaning.with_event_date(flattened).select(*schemas.SILVER.names)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened records that have an actor login, a repo name and a valid timestamp."""
    return cleaning.drop_incomplete(flatten_events(spark, data_dir))


def allowed_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened records whose event type is allowed in silver."""
    return cleaning.keep_allowed_types(flatten_events(spark, data_dir))


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened records with names normalized as in silver."""
    return cleaning.normalize_names(flatten_events(spark, data_dir))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate events by id: a silver dry run without quality gates or writes."""
    return cleaning.clean_events(load(spark, data_dir, "bronze_events"))


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze records to files, rebuild silver from them and return it."""
    lakehouse = _new_lakehouse(spark)
    bronze.append_records(load(spark, data_dir, "bronze_events"), lakehouse.bronze_path)
    silver.refresh_silver(lakehouse.bronze_path, lakehouse.silver)
    return lakehouse.silver.read()


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze records excluded from silver, each with its rejection reason."""
    records = load(spark, data_dir, "bronze_events")
    return silver.quarantine_rejects(records, new_work_path(spark, "rejects")).read()


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, new_from: datetime = START_OF_TODAY
) -> DataFrame:
    """Build silver from the hours before ``new_from``, merge the rest and return the changes."""
    records = load(spark, data_dir, "bronze_events")
    is_new = col("archive_hour") >= timestamp_literal(new_from)
    table = _new_lakehouse(spark).silver
    table.overwrite(cleaning.clean_events(records.filter(~is_new)))
    changes = silver.merge_into_silver(records.filter(is_new), table)
    checks.SILVER_GATE.enforce(table.read())
    return changes


def warehouse_copy(
    spark: SparkSession, data_dir: str, loaded_at: datetime = NEXT_RUN.run_time
) -> DataFrame:
    """Refresh silver, copy it into the warehouse source table and return that table."""
    table = _new_lakehouse(spark).silver
    _, source = run_concurrently(
        spark,
        lambda: silver.replace_silver(load(spark, data_dir, "bronze_events"), table),
        lambda: _create_seeded_source(spark, data_dir),
    )
    copy_to_warehouse(table.read(), source, loaded_at)
    return source.read().drop("event_date")


def table_overwrite_roundtrip(
    spark: SparkSession, data_dir: str, table_format: str = "parquet"
) -> DataFrame:
    """Overwrite yesterday's snapshot of the warehouse source with today's and read it back."""
    events = load(spark, data_dir, "warehouse_events")
    path = new_work_path(spark, "events")
    previous_snapshot = events.filter(
        col("loaded_at") < timestamp_literal(START_OF_TODAY)
    )
    replace_snapshot(previous_snapshot, path, table_format)
    return replace_snapshot(events, path, table_format)


def staging_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build of the staging table."""
    staging = _new_warehouse(spark).staging
    gold.update_staging(load(spark, data_dir, "warehouse_events"), staging)
    return staging.read()


def staging_upsert(
    spark: SparkSession, data_dir: str, lookback: Lookback = NEXT_RUN
) -> DataFrame:
    """Upsert the source rows in the lookback window into the stored staging table."""
    staging = _create_seeded_warehouse(spark, data_dir, "staging").staging
    gold.update_staging(load(spark, data_dir, "warehouse_events"), staging, lookback)
    return staging.read()


def staging_load_merge(
    spark: SparkSession, data_dir: str, run_time: datetime = NEXT_RUN.run_time
) -> DataFrame:
    """Merge the last hour's loads, including late events, into all models and return staging."""
    warehouse = _create_seeded_warehouse(spark, data_dir, *_STORED_TABLES)
    source = load(spark, data_dir, "warehouse_events")
    gold.merge_loads(source, warehouse, until=run_time, after=run_time - HOUR)
    return warehouse.staging.read()


def dim_actors_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build of the actor dimension from the stored staging table."""
    actors = _new_warehouse(spark).actors
    gold.update_names(load(spark, data_dir, "stored_staging"), actors)
    return actors.read()


def dim_actors_upsert(
    spark: SparkSession, data_dir: str, lookback: Lookback = NEXT_RUN
) -> DataFrame:
    """Merge the recently staged logins into the stored actor dimension."""
    actors = _create_seeded_warehouse(spark, data_dir, "actors").actors
    gold.update_names(load(spark, data_dir, "stored_staging"), actors, lookback)
    return actors.read()


def dim_repos_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build of the repository dimension from the stored staging table."""
    repos = _new_warehouse(spark).repos
    gold.update_names(load(spark, data_dir, "stored_staging"), repos)
    return repos.read()


def dim_repos_upsert(
    spark: SparkSession, data_dir: str, lookback: Lookback = NEXT_RUN
) -> DataFrame:
    """Merge the recently staged names into the stored repository dimension."""
    repos = _create_seeded_warehouse(spark, data_dir, "repos").repos
    gold.update_names(load(spark, data_dir, "stored_staging"), repos, lookback)
    return repos.read()


def dim_event_types_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the event type dimension from the stored staging table."""
    event_types = _new_warehouse(spark).event_types
    gold.rebuild_event_types(load(spark, data_dir, "stored_staging"), event_types)
    return event_types.read()


def fact_upsert(
    spark: SparkSession, data_dir: str, lookback: Lookback = NEXT_RUN
) -> DataFrame:
    """Upsert the staged lookback window into the stored facts, using possibly stale dimensions."""
    warehouse = _create_seeded_warehouse(spark, data_dir, "actors", "repos", "facts")
    gold.update_star_schema(
        load(spark, data_dir, "stored_staging"), warehouse, lookback, names=False
    )
    return warehouse.facts.read()


def gold_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job on an empty warehouse and return the fact table."""
    warehouse = _new_warehouse(spark)
    gold.run_gold(load(spark, data_dir, "warehouse_events"), warehouse, NEXT_RUN)
    return warehouse.facts.read()


def gold_incremental_run(
    spark: SparkSession, data_dir: str, lookback: Lookback = NEXT_RUN
) -> DataFrame:
    """Run the hourly incremental gold job on the stored tables and return the fact table."""
    warehouse = _create_seeded_warehouse(spark, data_dir, *_STORED_TABLES)
    gold.run_gold(load(spark, data_dir, "warehouse_events"), warehouse, lookback)
    return warehouse.facts.read()


def hourly_runs_catch_up(
    spark: SparkSession,
    data_dir: str,
    last_run: datetime = NEXT_RUN.run_time,
    runs: int = 7,
) -> DataFrame:
    """Run the staging model once per missed hour, tagging each row with the run that inserted it."""
    schema = schemas.columns(schemas.STAGING, inserted_at=schemas.TIMESTAMP_NTZ)
    staging = Table(spark, new_work_path(spark, "staging"), schema, "event_day")
    missed_runs = [Lookback(last_run - offset * HOUR) for offset in range(runs)]
    gold.catch_up_staging(
        load(spark, data_dir, "warehouse_events"), staging, missed_runs
    )
    return staging.read()


def fact_day_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 6, 10),
    last_day: date = date(2024, 6, 22),
) -> DataFrame:
    """Backfill the stored facts from the source for a date range."""
    warehouse = _create_seeded_warehouse(spark, data_dir, "actors", "repos", "facts")
    gold.backfill_facts(
        load(spark, data_dir, "warehouse_events"), warehouse, first_day, last_day
    )
    return warehouse.facts.read()


def fact_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair missing names and stale categories, days and hours in the stored facts."""
    facts = _create_seeded_warehouse(spark, data_dir, "facts").facts
    maintenance.repair_facts(facts, load(spark, data_dir, "stored_staging"))
    return facts.read()


def hourly_rollup_refresh(
    spark: SparkSession, data_dir: str, lookback: Lookback = NEXT_RUN
) -> DataFrame:
    """Update the stored staging table's hourly rollup for a pending merge and return the changes."""
    staging = _create_seeded_warehouse(spark, data_dir, "staging").staging
    counts_table = rollup.rollup_table(spark, new_work_path(spark, "hourly_counts"))
    counts_table.overwrite(rollup.hourly_counts(staging.read()))
    batch = star.build_staging_rows(
        lookback.recent_events(load(spark, data_dir, "warehouse_events"))
    )
    return rollup.refresh_rollup(
        counts_table, staging, materialize(batch), lookback.run_time
    )


def declared_tests_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all declared data tests on the source and stored tables and return the results."""
    relations = _load_relations(spark, data_dir, *_RELATION_INPUTS)
    relations["dim_event_types"] = star.build_event_type_dimension(relations["staging"])
    return checks.run_data_tests(relations)


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in the source and each stored table."""
    return checks.find_duplicate_keys(
        _load_relations(spark, data_dir, *_RELATION_INPUTS)
    )


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event types in the source and staging that fail the accepted-values tests."""
    return checks.find_unaccepted_types(
        _load_relations(spark, data_dir, "source", "staging")
    )


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and staging rows that fail a not-null test."""
    return checks.find_rows_with_nulls(
        _load_relations(spark, data_dir, "source", "staging")
    )


def archive_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end scheduled job on an empty lakehouse and return the fact table."""
    lakehouse = _new_lakehouse(spark)
    hourly_run.run_all(*_load_archives(spark, data_dir), lakehouse, NEXT_RUN)
    return lakehouse.warehouse.facts.read()


def archive_to_gold_next_hour(
    spark: SparkSession, data_dir: str, last_run: datetime = NEXT_RUN.run_time
) -> DataFrame:
    """Run a full build, then an incremental merge an hour later, and return the fact table."""
    fetches, lines = _load_archives(spark, data_dir)
    lakehouse = _new_lakehouse(spark)
    for run_time in (last_run - HOUR, last_run):
        visible_fetches = hourly_run.get_fetches_as_of(fetches, run_time)
        hourly_run.run_all(visible_fetches, lines, lakehouse, Lookback(run_time))
    return lakehouse.warehouse.facts.read()


def archive_to_gold_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate two job failures, rerun to completion and return the row count of each layer.

    The first attempt fails during landing, after the hours before today are written but before
    the ledger is committed. The second fails between the staging and fact updates.
    """
    fetches, lines = _load_archives(spark, data_dir)
    lakehouse = _new_lakehouse(spark)
    earlier_fetches = fetches.filter(
        col("archive_hour") < timestamp_literal(START_OF_TODAY)
    )
    for visible_fetches, last_step in (
        (earlier_fetches, "hours"),
        (fetches, "staging"),
    ):
        with suppress(_SimulatedFailure):
            hourly_run.run_all(
                visible_fetches,
                lines,
                lakehouse,
                NEXT_RUN,
                on_step=_fail_after_step(last_step),
            )
    hourly_run.run_all(fetches, lines, lakehouse, NEXT_RUN)
    return hourly_run.count_rows_by_layer(lakehouse)


def scheduled_warehouse_run(
    spark: SparkSession, data_dir: str, lookback: Lookback = NEXT_RUN
) -> DataFrame:
    """Land archives, refresh silver, copy it to a seeded warehouse, merge gold and return the facts."""
    fetches, lines = _load_archives(spark, data_dir)
    lakehouse = _new_lakehouse(spark)
    source, _ = run_concurrently(
        spark,
        lambda: _create_seeded_source(spark, data_dir),
        lambda: _seed_warehouse(lakehouse.warehouse, data_dir, *_STORED_TABLES),
    )
    visible_fetches = hourly_run.get_fetches_as_of(fetches, lookback.run_time)
    warehouse_load = hourly_run.Copy(source, loaded_at=lookback.run_time)
    hourly_run.run_all(visible_fetches, lines, lakehouse, lookback, copy=warehouse_load)
    return lakehouse.warehouse.facts.read()


def replaced_hours_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from each hour's first file, reload redelivered hours and return the fact changes."""
    fetches, lines = _load_archives(spark, data_dir)
    lakehouse = _new_lakehouse(spark)
    merge_silver = partial(
        merge_new_files, lakehouse.bronze_path, lakehouse.silver, lakehouse.checkpoint
    )
    report = Table(spark, new_work_path(spark, "fact_changes"), schemas.FACT_CHANGES)

    def propagate_changes(changes: DataFrame) -> None:
        arrivals.carry_to_gold(changes, lakehouse.warehouse)
        report.append(arrivals.fact_changes(changes))

    accepted = contract.validate_fetches(fetches, lines).filter(
        col("verdict") == "accepted"
    )
    first_fetches = materialize(
        landing.FIRST_FETCH.choose(accepted).select(*fetches.columns)
    )
    landing.land(first_fetches, lines, lakehouse.bronze_path)
    merge_silver()
    gold.run_gold(lakehouse.silver.recovered_rows(), lakehouse.warehouse, by_day=True)
    landing.land(fetches, lines, lakehouse.bronze_path)
    # Use a single batch so that each id is reported only once.
    merge_silver(propagate_changes, batch_bytes=sys.maxsize)
    checks.SILVER_GATE.enforce(lakehouse.silver.recovered_rows())
    return report.recovered_rows()


class _SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a run."""


def _fail_after_step(last_step: str) -> Callable[[str], None]:
    def on_step(step: str) -> None:
        if step == last_step:
            raise _SimulatedFailure(step)

    return on_step


def _load_archives(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_all(spark, data_dir, "archive_fetches", "archive_lines")


def _load_relations(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: load(spark, data_dir, _RELATION_INPUTS[name]) for name in names}


def _new_lakehouse(spark: SparkSession) -> Lakehouse:
    return Lakehouse(spark, create_work_folder(spark, "lakehouse"))


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return _new_lakehouse(spark).warehouse


def _create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a warehouse seeded with copies of the given stored tables."""
    return _seed_warehouse(_new_warehouse(spark), data_dir, *tables)


def _seed_warehouse(warehouse: Warehouse, data_dir: str, *tables: str) -> Warehouse:
    spark = warehouse.spark
    copy_tasks = (
        partial(
            getattr(warehouse, table).overwrite,
            load(spark, data_dir, f"stored_{table}"),
        )
        for table in tables
    )
    run_concurrently(spark, *copy_tasks)
    return warehouse


def _create_seeded_source(spark: SparkSession, data_dir: str) -> Table:
    seed_events = cleaning.with_event_date(load(spark, data_dir, "warehouse_events"))
    return source_table(spark, new_work_path(spark, "source")).overwrite(seed_events)
