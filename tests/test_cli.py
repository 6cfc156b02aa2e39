"""Tests for the command-line interface. The corrupted line is synthetic."""

from datetime import date

import pytest

from feedhouse import cli
from feedhouse.catalog import discover_queries, get_parameter_types, parse_arguments
from feedhouse.plans.gold import Lookback
from feedhouse.plans.lakehouse import Lakehouse
from tests.comparison import collect_row_counts
from tests.samples import at, make_event, events, make_archive_line, write_gzip

OLD_LINE = make_archive_line("old", "2024-06-01T10:00:00Z", "bo")


def get_fact_ids(lakehouse):
    return sorted(row.event_id for row in lakehouse.warehouse.facts.read().collect())


@pytest.fixture
def lakehouse(spark, tmp_path):
    return Lakehouse(spark, f"{tmp_path}/lake")


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_scheduled_runs_process_downloaded_files(run, lakehouse, tmp_path):
    hourly_command = (
        "run --downloads ~/in --lakehouse ~/lake --run-time 2024-06-22T13:10"
    )
    data_test_command = "test --silver ~/lake/silver --warehouse ~/lake"
    write_gzip(tmp_path / "in/2024-06-22-11.json.gz", make_archive_line("first"))
    assert run(hourly_command) == 0
    assert run(data_test_command) == 0

    review_line = make_archive_line("review", type="PullRequestReviewEvent")
    write_gzip(tmp_path / "in/2024-06-22-12.json.gz", review_line, OLD_LINE)
    assert run(f"{hourly_command} --merge-silver") == 0
    assert get_fact_ids(lakehouse) == ["first", "review"]
    assert run(data_test_command) == 1

    date_range_args = "--first-day 2024-06-01 --last-day 2024-06-01"
    assert (
        run(f"backfill --silver ~/lake/silver --warehouse ~/lake {date_range_args}")
        == 0
    )
    assert run("repair --warehouse ~/lake") == 0
    assert run("compact --lakehouse ~/lake") == 0
    assert get_fact_ids(lakehouse) == ["first", "old", "review"]


def test_each_stage_runs_as_separate_command(run, lakehouse, tmp_path):
    write_gzip(tmp_path / "in/2024-06-01-10.json.gz", OLD_LINE)
    write_gzip(
        tmp_path / "in/2024-06-22-11.json.gz", make_archive_line("lost"), "<html>"
    )
    write_gzip(tmp_path / "in/2024-06-22-12.json.gz", make_archive_line("new"))
    assert run("land --downloads ~/in --bronze ~/bronze --hours 2024-06-01T10") == 0
    assert run("silver --bronze ~/bronze --silver ~/silver") == 0
    assert run("land --downloads ~/in --bronze ~/bronze") == 1
    assert (
        run("silver --bronze ~/bronze --silver ~/silver --merge-from 2024-06-22") == 0
    )
    assert run("copy --silver ~/silver --source ~/warehouse_events.parquet") == 0
    assert run("query owner_rollup --data ~") == 0
    assert (
        run(
            "gold --source ~/warehouse_events.parquet --warehouse ~/lake --full-refresh"
        )
        == 0
    )
    assert get_fact_ids(lakehouse) == ["new", "old"]

    assert (
        run("stream --bronze ~/bronze --silver ~/lake/silver --checkpoint ~/progress")
        == 0
    )
    assert set(collect_row_counts(lakehouse.silver.read(), "id")) == {
        ("new",),
        ("old",),
    }


def test_truncated_download_exits_nonzero_after_processing_other_hours(
    run, lakehouse, tmp_path
):
    write_gzip(tmp_path / "in/2024-06-22-11.json.gz", make_archive_line("good"))
    gzip_bytes = (tmp_path / "in/2024-06-22-11.json.gz").read_bytes()
    (tmp_path / "in/2024-06-22-12.json.gz").write_bytes(gzip_bytes[:-20])
    assert run("land --downloads ~/in --bronze ~/bronze --hours 2024-06-22T11") == 0
    assert run("land --downloads ~/in --bronze ~/bronze") == 1
    assert run("run --downloads ~/in --lakehouse ~/lake --source ~/source") == 1
    assert get_fact_ids(lakehouse) == ["good"]
    assert collect_row_counts(
        lakehouse.spark.read.parquet(f"{tmp_path}/source"), "id"
    ) == {("good",): 1}


def test_event_three_days_late_is_loaded_into_facts_after_skipped_run(
    spark, run, lakehouse, tmp_path
):
    source_rows = [
        make_event("first", loaded="22 12:05"),
        make_event(None, loaded="22 12:05"),
        make_event("late", "19 12:00", "bo", loaded="22 13:05"),
        make_event("corrected", login="typo", loaded="22 13:05"),
        make_event("corrected", loaded="22 14:05"),
        make_event("next", loaded="22 15:05"),
    ]
    events(spark, *source_rows).write.parquet(f"{tmp_path}/source")
    for run_time in ("2024-06-22T12:10", "2024-06-22T14:10"):
        assert (
            run(f"loads --source ~/source --warehouse ~/lake --run-time {run_time}")
            == 0
        )
    fact_counts = collect_row_counts(
        lakehouse.warehouse.facts.read(), "event_id", "actor_login"
    )
    expected = [("first", "ann"), (None, "ann"), ("late", "bo"), ("corrected", "ann")]
    assert fact_counts == dict.fromkeys(expected, 1)


def test_named_query_writes_full_result(spark, run, data_dir, tmp_path):
    assert run(f"query declared_tests_report --data {data_dir} --output ~/report") == 0
    assert spark.read.parquet(f"{tmp_path}/report").count() == 23


def test_query_parameters_are_parsed_by_type():
    queries = discover_queries()
    backfill_args = parse_arguments(
        queries["fact_day_backfill"], ["first_day=2024-06-01"]
    )
    assert backfill_args == {"first_day": date(2024, 6, 1)}
    upsert_args = parse_arguments(queries["fact_upsert"], ["lookback=2024-06-01T10:10"])
    assert upsert_args == {"lookback": Lookback(at("01 10:10"))}
    assert get_parameter_types(queries["owner_rollup"]) == {}
    with pytest.raises(ValueError, match="no parameter 'day'"):
        parse_arguments(queries["owner_rollup"], ["day=1"])


def test_live_tables_ingest_inbox_idempotently(spark, run, tmp_path):
    events(spark, make_event("1"), make_event("1")).write.parquet(f"{tmp_path}/inbox")
    for _ in range(2):
        assert run("live --inbox ~/inbox --output ~/live") == 0

    def read_value_counts(table, column):
        return collect_row_counts(
            spark.read.parquet(f"{tmp_path}/live/{table}"), column
        )

    assert read_value_counts("facts", "event_id") == {("1",): 1}
    assert read_value_counts("dimension_keys", "key_value") == {
        ("ann",): 1,
        ("ann/app",): 1,
    }
    assert read_value_counts("hourly_events/counts", "members") == {(1,): 1}
    assert read_value_counts("load_counters", "loaded_rows") == {(2,): 1}
