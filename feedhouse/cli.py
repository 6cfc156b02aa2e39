"""The command line: one command for each job, for a scheduler to call.

A command exits with 0 if all went well and with 1 if the data failed a contract, gate or test.
"""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedhouse.catalog import discover_queries, get_parameter_types, parse_arguments
from feedhouse.operators.quality import QualityError
from feedhouse.plans import (
    arrivals,
    checks,
    gold,
    hourly_run,
    landing,
    maintenance,
    silver,
)
from feedhouse.plans.lakehouse import Lakehouse, Warehouse, silver_table, source_table
from feedhouse.plans.warehouse_load import copy_to_warehouse
from feedhouse.session import session_builder
from feedhouse.sources import bronze
from feedhouse.sources.downloads import read_downloads
from feedhouse.sources.inputs import load_all
from feedhouse.streaming.layers import merge_new_files
from feedhouse.streaming.live import update_live_tables

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, in the active Spark session if there is one, and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        options.command(spark, options)
    except QualityError as error:
        log.error("%s", error)
        return 1
    return 0


def _run(spark: SparkSession, options: Namespace) -> None:
    """The hourly run: land new archives, refresh silver and update gold; then report bad files."""
    lakehouse = Lakehouse(spark, options.lakehouse)
    merge = partial(merge_new_files, checkpoint=lakehouse.checkpoint)
    source = options.source and source_table(spark, options.source)
    summary = hourly_run.run_all(
        *_read_archives(spark, options, lakehouse.bronze_path),
        lakehouse,
        _build_lookback(options),
        update_silver=merge if options.merge_silver else silver.refresh_silver,
        copy=hourly_run.Copy(source, options.run_time) if source else None,
    )
    summary.enforce()


def _land(spark: SparkSession, options: Namespace) -> None:
    """Check new archives against the raw contract and land the accepted ones."""
    fetches, lines = _read_archives(spark, options, options.bronze, options.hours)
    landing.land(fetches, lines, options.bronze, options.hours).enforce()


def _silver(spark: SparkSession, options: Namespace) -> None:
    """Rebuild silver from bronze, or merge the latest days into it."""
    table = silver_table(spark, options.silver)
    if options.merge_from:
        records = bronze.read_days(spark, options.bronze, first_day=options.merge_from)
        silver.merge_into_silver(records, table)
    else:
        silver.refresh_silver(options.bronze, table)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Merge new and replaced bronze files into silver, and optionally on into a warehouse."""
    warehouse = options.warehouse and Warehouse(spark, options.warehouse)
    carry_on = (
        partial(arrivals.carry_to_gold, warehouse=warehouse) if warehouse else None
    )
    table = silver_table(spark, options.silver)
    merge_new_files(options.bronze, table, options.checkpoint, carry_on)


def _live(spark: SparkSession, options: Namespace) -> None:
    """Update the live facts, dimension keys and counters from new warehouse loads."""
    update_live_tables(spark, options.inbox, options.output)


def _copy(spark: SparkSession, options: Namespace) -> None:
    """Copy new and changed silver events into a warehouse's source table."""
    events = silver_table(spark, options.silver).read()
    copy_to_warehouse(events, source_table(spark, options.source), options.run_time)


def _gold(spark: SparkSession, options: Namespace) -> None:
    """Build staging, the dimensions and the facts, or merge the look-back window into them."""
    warehouse = Warehouse(spark, options.warehouse)
    by_day = bool(options.silver)
    gold.run_gold(
        _read_events(spark, options), warehouse, _build_lookback(options), by_day=by_day
    )


def _loads(spark: SparkSession, options: Namespace) -> None:
    """Merge the source's new loads into all gold models, however late their events are."""
    warehouse = Warehouse(spark, options.warehouse)
    gold.merge_loads(
        spark.read.parquet(options.source), warehouse, options.run_time, options.after
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Reload a range of days into the fact table."""
    warehouse = Warehouse(spark, options.warehouse)
    days = (options.first_day, options.last_day)
    gold.backfill_facts(
        _read_events(spark, options), warehouse, *days, by_day=bool(options.silver)
    )


def _test(spark: SparkSession, options: Namespace) -> None:
    """Run all declared data tests, and fail if any of them does."""
    relations = Warehouse(spark, options.warehouse).relations()
    checks.enforce_data_tests({"source": _read_events(spark, options), **relations})


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Mend the facts' missing names and stale categories, days and hours."""
    warehouse = Warehouse(spark, options.warehouse)
    days = maintenance.repair_facts(warehouse.facts, warehouse.staging.read())
    log.info("Rewrote %d days", len(days))


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files that hourly runs leave in the tables of a lakehouse."""
    lakehouse = Lakehouse(spark, options.lakehouse)
    ledger = landing.ledger_table(spark, lakehouse.bronze_path)
    records = (
        ledger,
        arrivals.copies_table(lakehouse.silver),
        lakehouse.warehouse.merged_loads,
    )
    for table in (*records, lakehouse.silver, *lakehouse.warehouse.tables().values()):
        if table.exists():
            log.info(
                "Rewrote %d partitions of %s",
                len(maintenance.compact(table)),
                table.path,
            )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on the tables of a data folder."""
    query = discover_queries()[options.name]
    result = query(spark, options.data, **parse_arguments(query, options.set))
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _read_archives(
    spark: SparkSession,
    options: Namespace,
    bronze_path: str,
    hours: list[datetime] | None = None,
) -> Sequence[DataFrame]:
    if options.downloads:
        known = landing.ledger_table(spark, bronze_path).recovered_rows()
        return read_downloads(spark, options.downloads, known, hours)
    return load_all(spark, options.data, "archive_fetches", "archive_lines")


def _read_events(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.silver:
        return silver_table(spark, options.silver).read()
    return spark.read.parquet(options.source)


def _build_lookback(options: Namespace) -> gold.Lookback | None:
    if options.full_refresh:
        return None
    return gold.Lookback(
        options.run_time, options.lookback_hours, options.lookback_days
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("feedhouse", description=__doc__, fromfile_prefix_chars="@")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *folders: str, sharing: Sequence[Callable] = ()
    ) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        added = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        for folder in folders:
            added.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        for add_options in sharing:
            add_options(added)
        return added

    run = add(_run, "lakehouse", sharing=[_archive_options, _lookback_options])
    run.add_argument(
        "--merge-silver",
        action="store_true",
        help="merge new files instead of rebuilding silver",
    )
    run.add_argument(
        "--source", metavar="FOLDER", help="copy silver here, and let gold read that"
    )
    add(_land, "bronze", sharing=[_archive_options]).add_argument(
        "--hours",
        nargs="+",
        type=datetime.fromisoformat,
        help="land only these: 2024-06-22T12",
    )
    add(_silver, "bronze", "silver").add_argument(
        "--merge-from",
        type=date.fromisoformat,
        metavar="DAY",
        help="only add and improve events",
    )
    add(_stream, "bronze", "silver", "checkpoint").add_argument(
        "--warehouse", metavar="FOLDER", help="make the same changes in the gold models"
    )
    add(_live, "inbox", "output")
    add(_copy, "silver", "source", sharing=[_run_time_option])
    add(_gold, "warehouse", sharing=[_event_options, _lookback_options])
    add(_loads, "source", "warehouse", sharing=[_run_time_option]).add_argument(
        "--after",
        type=datetime.fromisoformat,
        default=datetime.min,
        help="a first run's start",
    )
    backfill = add(_backfill, "warehouse", sharing=[_event_options])
    backfill.add_argument("--first-day", required=True, type=date.fromisoformat)
    backfill.add_argument("--last-day", required=True, type=date.fromisoformat)
    add(_test, "warehouse", sharing=[_event_options])
    add(_repair, "warehouse")
    add(_compact, "lakehouse")
    add(_query, "data", sharing=[_query_options])
    return parser


def _archive_options(parser: ArgumentParser) -> None:
    either = parser.add_mutually_exclusive_group(required=True)
    either.add_argument(
        "--downloads", metavar="FOLDER", help="files like 2024-06-22-12.json.gz"
    )
    either.add_argument(
        "--data", metavar="FOLDER", help="tables archive_fetches and archive_lines"
    )


def _event_options(parser: ArgumentParser) -> None:
    either = parser.add_mutually_exclusive_group(required=True)
    either.add_argument("--silver", metavar="FOLDER", help="the silver table")
    either.add_argument(
        "--source", metavar="PATH", help="any Parquet table of flat events"
    )


def _run_time_option(parser: ArgumentParser) -> None:
    now = datetime.now(timezone.utc)
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=now,
        help="in UTC; now by default",
    )


def _lookback_options(parser: ArgumentParser) -> None:
    _run_time_option(parser)
    parser.add_argument(
        "--lookback-hours", type=int, default=1, help="for staging and facts"
    )
    parser.add_argument(
        "--lookback-days", type=int, default=1, help="for the name dimensions"
    )
    parser.add_argument(
        "--full-refresh", action="store_true", help="rebuild instead of merging"
    )


def _query_options(parser: ArgumentParser) -> None:
    queries = dict(sorted(discover_queries().items()))
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the whole result"
    )
    parser.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="KEY=VALUE",
        help="parameters, shown in brackets",
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name:31}{query.__doc__.splitlines()[0]}"
        + "".join(f" [{parameter}]" for parameter in get_parameter_types(query))
        for name, query in queries.items()
    )
