"""Tests for late data handling and idempotent batch processing in streaming jobs."""

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedhouse import schemas
from feedhouse.operators.merge import add_to_counts
from feedhouse.plans.lakehouse import silver_table
from feedhouse.sources.workspace import materialize
from feedhouse.streaming import layers, monitors
from feedhouse.streaming.runner import run_available_now, replay
from tests.comparison import collect_row_counts
from tests.samples import (
    Stop,
    make_arrow_table,
    at,
    list_data_files,
    make_event,
    events,
    make_dataframe,
    make_archive_line,
    make_bronze_record,
    records,
    write_gzip,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Run a streaming job on new rows. With ``reprocess``, delete the last commit and rerun."""

    def run(job, df, reprocess=False):
        df.write.mode("append").parquet(f"{tmp_path}/inbox")
        stream = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/inbox")
        run_available_now(job(stream), f"{tmp_path}/checkpoint")
        if reprocess:
            commit_file = max((tmp_path / "checkpoint/commits").glob("[0-9]"))
            commit_file.unlink()
            commit_file.with_name(f".{commit_file.name}.crc").unlink()
            run_available_now(job(stream), f"{tmp_path}/checkpoint")

    return run


def make_microbatch(spark, *rows):
    return records(spark, *rows).selectExpr(
        "*", "'a.json.gz' AS file", "false AS is_blank"
    )


def test_replay_emits_each_row_once_in_arrival_order(spark):
    df = make_dataframe(
        spark, "arrival int", [(value,) for value in (3, 3, 2, 2, 1, 1, None)]
    )
    batches = []

    def job(input_path):
        stream = spark.readStream.schema(df.schema).parquet(
            input_path, recursiveFileLookup=True
        )
        return stream.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(collect_row_counts(batch_df))
        )

    replay(df, "arrival", job, format="parquet")
    assert batches == [{(1,): 2, (None,): 1}, {(2,): 2}, {(3,): 2}]


def test_late_higher_priority_duplicate_replaces_silver_row(spark, deliver, tmp_path):
    silver = silver_table(spark, f"{tmp_path}/silver")
    job = partial(layers.keep_silver_current, silver=silver)
    deliver(
        job, make_microbatch(spark, make_bronze_record("1"), make_bronze_record("2"))
    )
    late_records = [
        make_bronze_record("1", "2023-01-01T00:00:00Z"),
        make_bronze_record("2", "2024-06-23T00:00:00Z"),
    ]
    deliver(job, make_microbatch(spark, *late_records), reprocess=True)
    actual = collect_row_counts(silver.read(), "id", "event_date")
    assert actual == {("1", date(2023, 1, 1)): 1, ("2", date(2024, 6, 22)): 1}


@pytest.mark.parametrize("bad_line", [make_archive_line(None), "<html>"])
def test_quality_gate_failure_stops_stream(spark, tmp_path, bad_line):
    silver = silver_table(spark, f"{tmp_path}/silver")
    write_gzip(tmp_path / "bronze/a.json.gz", make_archive_line("1"), bad_line)
    with pytest.raises(StreamingQueryException, match="bronze gate"):
        layers.merge_new_files(f"{tmp_path}/bronze", silver, f"{tmp_path}/checkpoint")
    assert not silver.exists()


def test_lines_are_accepted_or_quarantined_exactly_once(spark, deliver, tmp_path):
    job = partial(layers.split_by_contract, path=f"{tmp_path}/lines")
    lines_df = make_dataframe(
        spark,
        schemas.RAW_LINES,
        [(1, 1, make_archive_line("1")), (1, 2, ""), (1, 3, "[]")],
    )
    deliver(job, lines_df, reprocess=True)
    actual = collect_row_counts(
        spark.read.parquet(f"{tmp_path}/lines"), "line_no", "outcome", "violation"
    )
    assert actual == {(1, "accepted", None): 1, (3, "quarantined", "not_object"): 1}


def test_fact_upsert_keeps_latest_load_regardless_of_arrival_order(
    spark, deliver, tmp_path
):
    facts = layers.live_facts_table(spark, f"{tmp_path}/facts")
    job = partial(layers.keep_facts_current, facts=facts)
    deliver(job, events(spark, make_event("1"), make_event("2"), make_event(None)))
    late_events = [
        make_event("1", None, loaded="22 14:05"),
        make_event("2", "01 12:00", loaded="01 13:05"),
    ]
    deliver(job, events(spark, *late_events), reprocess=True)
    actual = collect_row_counts(facts.read(), "event_id", "event_day")
    assert actual == {("1", None): 1, ("2", date(2024, 6, 22)): 1}


def test_dimension_keys_are_updated_incrementally(spark, deliver, tmp_path):
    keys = layers.dimension_keys_table(spark, f"{tmp_path}/keys")
    actors_df = make_dataframe(
        spark, schemas.ACTORS, [("ann",), ("ann",), ("idle",), (None,)]
    )
    keys.overwrite(
        layers.build_initial_keys(actors_df, make_dataframe(spark, schemas.REPOS, []))
    )
    job = partial(layers.keep_dimension_keys_current, keys=keys)
    deliver(job, events(spark, make_event("1", repo=None)))
    deliver(job, events(spark, make_event("2", "01 12:00", repo="ann")), reprocess=True)
    assert collect_row_counts(layers.read_current_keys(keys)) == {
        ("actor", "ann", False, at("01 12:00"), at("22 12:00")): 1,
        ("actor", "idle", False, None, None): 1,
        ("repo", "ann", True, at("01 12:00"), at("01 12:00")): 1,
    }


def test_redelivered_event_is_counted_once(spark, deliver, tmp_path):
    job = partial(monitors.HOURLY_EVENTS.keep_current, folder=f"{tmp_path}/counter")
    counts = monitors.HOURLY_EVENTS.counts_table(spark, f"{tmp_path}/counter")
    deliver(
        job,
        events(
            spark,
            make_event("1"),
            make_event("1", "22 12:59"),
            make_event("1", "20 12:00"),
        ),
    )
    assert collect_row_counts(counts.read(), "members") == {(1,): 2}
    deliver(job, events(spark, make_event("1"), make_event("2")), reprocess=True)
    hourly_counts = collect_row_counts(counts.read(), "window_start", "members")
    assert hourly_counts == {(at("20 12:00"), 1): 1, (at("22 12:00"), 2): 1}


def test_surge_is_detected_across_batches_and_midnight(spark, deliver, tmp_path):
    job = partial(monitors.REPO_SURGES.keep_current, folder=f"{tmp_path}/counter")
    read_surges = partial(monitors.REPO_SURGES.current, spark, f"{tmp_path}/counter")
    deliver(
        job,
        events(spark, make_event("1", "22 00:20"), make_event("2", "22 00:00", "bo")),
    )
    assert read_surges().isEmpty()
    deliver(job, events(spark, make_event("3", "21 23:45", "cy")), reprocess=True)
    window_counts = collect_row_counts(read_surges(), "window_start", "members")
    assert window_counts == {(at("21 23:30"), 3): 1, (at("21 23:45"), 3): 1}


def test_surge_detection_ignores_incomplete_and_duplicate_rows(
    spark, deliver, tmp_path, any_size
):
    job = partial(monitors.REPO_SURGES.keep_current, folder=f"{tmp_path}/counter")
    counts = monitors.REPO_SURGES.counts_table(spark, f"{tmp_path}/counter")
    incomplete_events = [
        make_event("1", None),
        make_event("2", login=None),
        make_event("3", repo=None),
    ]
    valid_events = [make_event("4"), make_event("4"), make_event(None, login="")]
    deliver(job, events(spark, *incomplete_events))
    deliver(job, events(spark, *valid_events))
    files_before = list_data_files(counts.path)
    deliver(job, events(spark, *incomplete_events, *valid_events))
    assert list_data_files(counts.path) == files_before

    deliver(
        job,
        events(spark, make_event("4", "22 12:15"), make_event("4", "22 12:45", "Ann")),
    )
    members_by_window = {
        "11:15": 2,
        "11:30": 2,
        "11:45": 2,
        "12:00": 3,
        "12:15": 2,
        "12:30": 1,
        "12:45": 1,
    }
    expected = {
        (at(f"22 {start}"), count): 1 for start, count in members_by_window.items()
    }
    assert collect_row_counts(counts.read(), "window_start", "members") == expected


def test_counter_deduplicates_in_one_pass_and_writes_counts_once(
    spark, deliver, tmp_path, without_broadcast, written_rows
):
    counter = monitors.REPO_SURGES
    folder = f"{tmp_path}/counter"
    job = partial(counter.keep_current, folder=folder)
    deliver(job, events(spark, make_event("1", "22 13:00")))
    # Expect one input row, one deduplication state row and four window counts.
    assert [row_count for _, row_count in written_rows if row_count] == [1, 1, 4]
    written_rows.clear()
    deliver(job, events(spark, make_event("2", "22 13:00", "bo")))
    # Later batches are also materialized after aggregation for comparison with the stored state.
    assert [row_count for _, row_count in written_rows if row_count] == [1, 1, 1, 4]

    state_table = counter.marks_table(spark, folder)
    unseen_df = counter._unseen(state_table.read(), state_table, materialize)
    plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 1)


def test_failure_between_count_and_state_writes_does_not_double_count(
    spark, deliver, tmp_path, monkeypatch
):
    def add_counts_then_fail(*args, **kwargs):
        add_to_counts(*args, **kwargs)
        raise Stop

    job = partial(monitors.REPO_SURGES.keep_current, folder=f"{tmp_path}/counter")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(monitors, "add_to_counts", add_counts_then_fail)
        deliver(job, events(spark, make_event("1")))
    deliver(job, events(spark, make_event("1"), make_event("2", login="bo")))
    counts = monitors.REPO_SURGES.counts_table(spark, f"{tmp_path}/counter")
    assert collect_row_counts(counts.read(), "members") == {(2,): 4}


def test_rows_written_per_batch_stay_bounded_across_hourly_loads(
    spark, tmp_path, written_rows
):
    """Run 24 loads for one day, each with 50 new events and duplicates of the previous 50."""
    for load_index in range(24):
        event_ids = range(max(load_index - 1, 0) * 50, (load_index + 1) * 50)
        rows = [
            make_event(str(event_id), f"22 {event_id // 50:02}:00", f"user{event_id}")
            for event_id in event_ids
        ]
        pq.write_table(
            make_arrow_table(schemas.WAREHOUSE_EVENTS, rows),
            tmp_path / f"{load_index}.parquet",
        )
    reader = spark.readStream.schema(schemas.WAREHOUSE_EVENTS).option(
        "maxFilesPerTrigger", 1
    )
    stream = reader.parquet(f"{tmp_path}/*.parquet")

    run_available_now(
        monitors.HOURLY_EVENTS.keep_current(stream, f"{tmp_path}/counter"),
        f"{tmp_path}/counted",
    )
    assert max(row_count for _, row_count in written_rows) <= 100
    assert (
        sum(row_count for path, row_count in written_rows if "/marks" in path) == 1200
    )
    counts_df = monitors.HOURLY_EVENTS.current(spark, f"{tmp_path}/counter")
    assert collect_row_counts(counts_df, "members") == {(50,): 24}

    written_rows.clear()
    keys = layers.dimension_keys_table(spark, f"{tmp_path}/keys")
    run_available_now(
        layers.keep_dimension_keys_current(stream, keys), f"{tmp_path}/keyed"
    )
    assert sum(row_count for _, row_count in written_rows) <= 3 * 24 * 101
    assert layers.read_current_keys(keys).count() == 1201


def test_incremental_load_counters_match_full_recompute(spark, deliver, tmp_path):
    first_df = events(spark, make_event("1"))
    second_df = events(spark, make_event("1"), make_event(None, "01 12:00"))
    expected_df = monitors.load_counters(first_df.union(second_df))
    table = monitors.load_counters_table(spark, f"{tmp_path}/counters")
    job = partial(monitors.keep_load_counters_current, counters=table)
    deliver(job, first_df)
    deliver(job, second_df, reprocess=True)
    assert collect_row_counts(table.read()) == collect_row_counts(expected_df)
