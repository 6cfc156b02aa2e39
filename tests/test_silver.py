"""Tests for the silver full refresh and incremental merge jobs."""

from datetime import date

import pytest

from feedhouse.operators import cleaning
from feedhouse.operators.quality import QualityError
from feedhouse.plans import silver
from feedhouse.plans.lakehouse import silver_table
from tests.comparison import collect_row_counts
from tests.samples import (
    list_data_files,
    make_archive_line,
    make_bronze_record,
    records,
    write_gzip,
)

EXISTING_RECORDS = [
    make_bronze_record("stays", "2024-06-01T12:00:00Z"),
    make_bronze_record("moves", "2024-06-03T12:00:00Z"),
    make_bronze_record("renamed", "2024-06-04T12:00:00Z", login="bo"),
]


@pytest.fixture
def table(spark, tmp_path):
    table = silver_table(spark, f"{tmp_path}/silver")
    return table.overwrite(cleaning.clean_events(records(spark, *EXISTING_RECORDS)))


def test_refresh_overwrites_table_and_reports_record_counts(table, tmp_path):
    lines = [
        make_archive_line("1"),
        make_archive_line("1"),
        "",
        make_archive_line("2", type="WatchEvent"),
    ]
    write_gzip(
        tmp_path / "bronze/year=2024/month=6/day=22/data_2024-06-22-12.json.gz", *lines
    )
    summary = silver.refresh_silver(f"{tmp_path}/bronze", table)
    assert summary == silver.SilverSummary(records_read=3, records_kept=1)
    assert collect_row_counts(table.read(), "id") == {("1",): 1}
    assert {file.parent.name for file in list_data_files(table.path)} == {
        "event_date=2024-06-22"
    }


def test_refresh_of_existing_table_writes_each_event_once(spark, table, written_rows):
    silver.replace_silver(
        records(spark, *EXISTING_RECORDS, *EXISTING_RECORDS, make_bronze_record("new")),
        table,
    )
    assert [count for _, count in written_rows if count] == [4]
    assert table.read().count() == 4


@pytest.mark.parametrize("others", [[make_bronze_record("1")], []])
@pytest.mark.parametrize("job", [silver.replace_silver, silver.merge_into_silver])
def test_bronze_gate_failure_leaves_table_unchanged(spark, table, job, others):
    files_before = list_data_files(table.path)
    with pytest.raises(QualityError, match="bronze gate"):
        job(records(spark, *others, make_bronze_record(None)), table)
    assert list_data_files(table.path) == files_before
    assert table.read().count() == len(EXISTING_RECORDS)


@pytest.mark.parametrize("job", [silver.replace_silver, silver.merge_into_silver])
def test_silver_gate_failure_leaves_table_unchanged(spark, table, job, monkeypatch):
    files_before = list_data_files(table.path)
    monkeypatch.setattr(cleaning, "keep_allowed_types", lambda events: events)
    with pytest.raises(QualityError, match="silver gate"):
        job(records(spark, make_bronze_record("1", type="WatchEvent")), table)
    assert list_data_files(table.path) == files_before


def test_merge_matches_full_refresh_and_rewrites_only_changed_partitions(
    spark, table, any_size
):
    incoming_records = [
        make_bronze_record("stays", "2024-06-01T13:00:00Z"),
        make_bronze_record("moves", "2024-06-02T12:00:00Z"),
        make_bronze_record("renamed", "2024-06-04T12:00:00Z", login="ann"),
        make_bronze_record("new"),
    ]
    unchanged_files = list_data_files(table.path, "event_date=2024-06-01")
    changes_df = silver.merge_into_silver(records(spark, *incoming_records), table)

    assert collect_row_counts(
        changes_df, "id", "change_kind", "previous_event_date"
    ) == {
        ("moves", "replaced", date(2024, 6, 3)): 1,
        ("renamed", "replaced", date(2024, 6, 4)): 1,
        ("new", "inserted", None): 1,
    }
    assert collect_row_counts(table.read()) == collect_row_counts(
        cleaning.clean_events(records(spark, *EXISTING_RECORDS, *incoming_records))
    )
    assert list_data_files(table.path, "event_date=2024-06-01") == unchanged_files
    assert silver.merge_into_silver(records(spark, *incoming_records), table).isEmpty()
