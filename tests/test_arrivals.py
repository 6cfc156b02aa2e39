"""Test streaming updates to silver and downstream gold when archive hours are re-ingested."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from feedhouse.operators import cleaning, star
from feedhouse.plans import arrivals, landing
from feedhouse.plans.lakehouse import Lakehouse
from feedhouse.plans.silver import refresh_silver
from feedhouse.sources import bronze
from feedhouse.streaming.layers import merge_new_files
from tests.comparison import collect_row_counts
from tests.samples import (
    Stop,
    make_archive_tables,
    at,
    list_data_files,
    make_archive_line,
)


@pytest.fixture
def lakehouse(spark, tmp_path):
    return Lakehouse(spark, f"{tmp_path}/the lake")


@pytest.fixture
def land(spark, lakehouse):
    """Return a function that ingests ``{hour: lines}`` for one day, with increasing fetch times."""
    fetch_minutes = iter(range(10, 60))

    def ingest(lines_by_hour):
        fetches = [
            (minute, f"22 {hour}:00", f"22 15:{minute}", 200, lines)
            for (hour, lines), minute in zip(lines_by_hour.items(), fetch_minutes)
        ]
        landing.land(*make_archive_tables(spark, *fetches), lakehouse.bronze_path)

    return ingest


def stream_and_get_silver_ids(lakehouse, on_changes=None):
    """Stream new files into silver, assert it matches a full refresh, and return its sorted IDs."""
    merge_new_files(
        lakehouse.bronze_path, lakehouse.silver, lakehouse.checkpoint, on_changes
    )
    expected_df = cleaning.clean_events(
        bronze.read_records(lakehouse.spark, lakehouse.bronze_path)
    )
    assert collect_row_counts(lakehouse.silver.read()) == collect_row_counts(
        expected_df
    )
    return sorted(row.id for row in expected_df.collect())


def test_replacing_hour_deletes_stale_events_from_silver_and_gold(
    lakehouse, land, any_size
):
    update_gold = partial(arrivals.carry_to_gold, warehouse=lakehouse.warehouse)
    facts = lakehouse.warehouse.facts
    unchanged_line = make_archive_line("quiet", "2024-06-02T12:00:00Z")
    earlier_duplicate = make_archive_line("twice", "2024-06-01T12:00:00Z")
    land(
        {
            10: [make_archive_line("1"), make_archive_line("2"), earlier_duplicate],
            11: [make_archive_line("twice"), unchanged_line],
        }
    )
    assert stream_and_get_silver_ids(lakehouse, update_gold) == [
        "1",
        "2",
        "quiet",
        "twice",
    ]
    original_files = list_data_files(facts.path, "event_day=2024-06-02")

    land(
        {
            10: [
                make_archive_line("1"),
                make_archive_line("3", login="bo", type="IssuesEvent"),
            ]
        }
    )
    assert stream_and_get_silver_ids(lakehouse, update_gold) == [
        "1",
        "3",
        "quiet",
        "twice",
    ]
    assert lakehouse.silver.read().filter("id = 'twice'").first().created_at_ts == at(
        "22 12:00"
    )
    assert collect_row_counts(facts.read()) == collect_row_counts(
        star.build_facts_from_source(lakehouse.silver.read())
    )
    assert list_data_files(facts.path, "event_day=2024-06-02") == original_files
    assert set(collect_row_counts(lakehouse.warehouse.actors.read())) == {
        ("ann",),
        ("bo",),
    }
    assert lakehouse.warehouse.event_types.read().count() == 2

    land({11: []})
    assert stream_and_get_silver_ids(lakehouse, update_gold) == ["1", "3"]
    assert lakehouse.warehouse.staging.read().count() == facts.read().count() == 2


def test_batch_is_replayed_after_failure_between_silver_and_duplicate_writes(
    lakehouse, land, monkeypatch
):
    land(
        {
            10: [make_archive_line("1"), make_archive_line("2")],
            11: [make_archive_line("2", login="bo")],
        }
    )
    stream_and_get_silver_ids(lakehouse)
    land({10: [make_archive_line("1")]})
    original_apply = arrivals.apply_changes

    def apply_then_fail(*args):
        original_apply(*args)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(arrivals, "apply_changes", apply_then_fail)
        stream_and_get_silver_ids(lakehouse)
    land({11: [make_archive_line("3")]})
    assert stream_and_get_silver_ids(lakehouse) == ["1", "3"]


def test_stream_updates_silver_after_stale_full_refresh(lakehouse, land):
    land({10: [make_archive_line("1"), make_archive_line("2")]})
    refresh_silver(lakehouse.bronze_path, lakehouse.silver)
    land({10: [make_archive_line("1"), make_archive_line("3")]})
    assert stream_and_get_silver_ids(lakehouse) == ["1", "3"]
