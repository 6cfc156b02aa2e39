"""Tests for the gold job and its table maintenance jobs."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import lit

from feedhouse import schemas
from feedhouse.operators import star
from feedhouse.operators.cleaning import with_event_date
from feedhouse.plans import gold, maintenance, rollup
from feedhouse.plans.gold import Lookback
from feedhouse.plans.lakehouse import Warehouse, source_table
from feedhouse.plans.warehouse_load import copy_to_warehouse
from feedhouse.sources.tables import Table
from tests.comparison import collect_row_counts
from tests.samples import Stop, at, list_data_files, make_event, events, make_dataframe

LOOKBACK = Lookback(at("22 13:10"))
HISTORICAL_EVENTS = [make_event("old", "01 12:00"), make_event("moves", "20 12:00")]
INCOMING_EVENTS = [
    make_event("moves", "22 12:30", "bo", "bo/lib", "IssuesEvent"),
    make_event("late", "22 11:00", "cy"),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def assert_incoming_events_loaded(warehouse):
    columns = ("event_id", "actor_login", "repo_name", "event_category", "event_day")
    assert collect_row_counts(warehouse.facts.read(), *columns) == {
        ("old", "ann", "ann/app", "Code", date(2024, 6, 1)): 1,
        ("moves", "bo", "bo/lib", "Issue", date(2024, 6, 22)): 1,
    }
    assert collect_row_counts(warehouse.staging.read(), "event_id") == {
        ("old",): 1,
        ("moves",): 1,
    }
    assert collect_row_counts(warehouse.actors.read()) == {("ann",): 1, ("bo",): 1}


def test_lookback_starts_at_previous_hour_and_has_no_upper_bound(spark):
    event_times = {
        "out": "22 11:59:59.999999",
        "in": "22 12:00",
        "future": "30 00:00",
        "null": None,
    }
    source_df = events(
        spark, *(make_event(event_id, time) for event_id, time in event_times.items())
    )
    assert set(collect_row_counts(LOOKBACK.recent_events(source_df), "id")) == {
        ("in",),
        ("future",),
    }
    assert LOOKBACK.first_day == date(2024, 6, 21)
    assert Lookback(at("22 00:10"), hours=3).first_time == at("21 21:00")


def test_unrelated_event_date_column_does_not_filter_rows(spark, warehouse):
    source_df = events(spark, *INCOMING_EVENTS).withColumn(
        "event_date", lit(None).cast("date")
    )
    gold.run_gold(events(spark, *HISTORICAL_EVENTS), warehouse)
    gold.run_gold(source_df, warehouse, LOOKBACK)
    assert_incoming_events_loaded(warehouse)
    gold.backfill_facts(source_df, warehouse, date(2024, 6, 22), date(2024, 6, 22))
    assert ("late",) in collect_row_counts(warehouse.facts.read(), "event_id")


def test_missing_dimension_keys_yield_null_and_duplicate_keys_fan_out(spark, any_size):
    source_rows = [
        make_event("1"),
        make_event("2", login="bo", type=None),
        make_event("3", login=None, repo=""),
    ]
    staged_df = star.build_staging_rows(events(spark, *source_rows))
    actors_df = make_dataframe(spark, schemas.ACTORS, [("ann",), ("ann",), (None,)])
    repos_df = make_dataframe(spark, schemas.REPOS, [("ann/app",)] * 3 + [("",)])
    facts_df = star.build_fact_rows(
        staged_df, actors_df, repos_df, star.build_event_type_dimension(staged_df)
    )
    assert collect_row_counts(
        facts_df, "event_id", "actor_login", "repo_name", "event_category"
    ) == {
        ("1", "ann", "ann/app", "Code"): 6,
        ("2", None, "ann/app", None): 3,
        ("3", None, "", "Code"): 1,
    }


def test_first_run_is_full_load_and_next_run_merges(spark, warehouse, any_size):
    gold.run_gold(events(spark, *HISTORICAL_EVENTS), warehouse, LOOKBACK)
    unaffected_files = list_data_files(warehouse.facts.path, "event_day=2024-06-01")
    gold.run_gold(events(spark, *INCOMING_EVENTS), warehouse, LOOKBACK)
    assert_incoming_events_loaded(warehouse)
    assert (
        list_data_files(warehouse.facts.path, "event_day=2024-06-01")
        == unaffected_files
    )


def test_star_schema_can_be_queried_with_sql(spark, warehouse):
    gold.run_gold(events(spark, *HISTORICAL_EVENTS), warehouse)
    warehouse.create_views()
    query = "SELECT actor_login, count(*) FROM fact JOIN dim_actors USING (actor_login) GROUP BY 1"
    assert collect_row_counts(spark.sql(query)) == {("ann", 2): 1}


@pytest.mark.parametrize("stopped", ["staging", "dim_actors", "fact"])
def test_run_interrupted_during_merge_can_be_retried(
    spark, warehouse, monkeypatch, stopped
):
    gold.run_gold(events(spark, *HISTORICAL_EVENTS), warehouse)
    original_apply = Table._apply

    def apply_then_fail(table, revision):
        original_apply(table, revision)
        if table == warehouse.tables()[stopped]:
            raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "_apply", apply_then_fail)
        gold.run_gold(events(spark, *INCOMING_EVENTS), warehouse, LOOKBACK)
    gold.run_gold(events(spark, *INCOMING_EVENTS), warehouse, LOOKBACK)
    assert_incoming_events_loaded(warehouse)


def test_backfill_loads_late_events_and_their_dimension_keys(spark, warehouse):
    gold.run_gold(
        events(spark, *HISTORICAL_EVENTS, make_event("withdrawn", "21 12:00")),
        warehouse,
    )
    unaffected_files = list_data_files(warehouse.facts.path, "event_day=2024-06-01")
    source_df = events(
        spark, *INCOMING_EVENTS, make_event(None), make_event("after", "23 00:00")
    )
    for _ in range(2):
        gold.backfill_facts(source_df, warehouse, date(2024, 6, 21), date(2024, 6, 22))
        id_counts = collect_row_counts(warehouse.facts.read(), "event_id")
        assert id_counts == Counter([("old",), ("moves",), ("late",), (None,)])
    assert collect_row_counts(warehouse.actors.read()) == Counter(
        [("ann",), ("bo",), ("cy",)]
    )
    assert (
        list_data_files(warehouse.facts.path, "event_day=2024-06-01")
        == unaffected_files
    )


def test_backfill_rejects_reversed_date_range(spark, warehouse):
    with pytest.raises(ValueError, match="after the last"):
        gold.backfill_facts(
            events(spark), warehouse, date(2024, 6, 2), date(2024, 6, 1)
        )


def test_incremental_rollup_matches_full_recompute(
    spark, warehouse, tmp_path, any_size
):
    staged_df = star.build_staging_rows(
        events(spark, *HISTORICAL_EVENTS, make_event("stays", "22 11:30"))
    )
    batch_df = star.build_staging_rows(events(spark, *INCOMING_EVENTS))
    expected_df = rollup.hourly_counts(
        staged_df.filter("event_id != 'moves'").union(batch_df)
    )
    staging_table = warehouse.staging.overwrite(staged_df)
    counts_table = rollup.rollup_table(spark, f"{tmp_path}/counts")
    counts_table.overwrite(rollup.hourly_counts(staged_df))
    unaffected_files = list_data_files(counts_table.path, "day=2024-06-01")

    assert (
        rollup.refresh_rollup(
            counts_table, staging_table, batch_df, LOOKBACK.run_time
        ).count()
        == 3
    )
    assert rollup.refresh_rollup(
        counts_table, staging_table, batch_df, LOOKBACK.run_time
    ).isEmpty()
    assert collect_row_counts(
        counts_table.read().drop("updated_by")
    ) == collect_row_counts(expected_df.drop("updated_by"))
    assert list_data_files(counts_table.path, "day=2024-06-01") == unaffected_files


def test_copy_to_warehouse_joins_only_changed_partitions_and_reloads_only_changed_events(
    spark, tmp_path
):
    warehouse_source = source_table(spark, f"{tmp_path}/source")
    existing_rows = [
        make_event("held", "01 12:00"),
        *[make_event("twice", "01 12:00")] * 2,
        make_event("foreign"),
    ]
    warehouse_source.overwrite(with_event_date(events(spark, *existing_rows)))

    def copy_silver(loaded_at, *rows):
        silver_df = with_event_date(
            events(spark, *existing_rows[:2], *rows).drop("loaded_at")
        )
        return copy_to_warehouse(silver_df, warehouse_source, at(loaded_at))

    assert copy_silver("22 14:10", *HISTORICAL_EVENTS) == {"2024-06-01", "2024-06-20"}
    assert copy_silver("22 15:10", HISTORICAL_EVENTS[0], *INCOMING_EVENTS) == {
        "2024-06-22"
    }
    assert copy_silver("22 16:10", HISTORICAL_EVENTS[0], *INCOMING_EVENTS) == set()
    ids_by_load_time = {
        "13:05": ["held", "foreign"],
        "14:10": ["twice", "old"],
        "15:10": ["moves", "late"],
    }
    assert collect_row_counts(warehouse_source.read(), "id", "loaded_at") == Counter(
        (event_id, at(f"22 {time}"))
        for time, ids in ids_by_load_time.items()
        for event_id in ids
    )


def test_repair_rewrites_only_invalid_partitions(spark, warehouse, any_size):
    expected_df = star.build_facts_from_source(
        events(spark, make_event("1", "01 12:00"), make_event("2", "01 13:00"))
    )
    invalid_rows = [
        (
            "2",
            None,
            "PushEvent",
            "Old",
            "ann/app",
            at("01 13:00"),
            date(2024, 6, 2),
            None,
        )
    ]
    facts_table = warehouse.facts
    facts_table.overwrite(
        expected_df.filter("event_id = '1'").union(
            make_dataframe(spark, schemas.FACTS, invalid_rows)
        )
    )
    unaffected_files = list_data_files(facts_table.path, "event_day=2024-06-01")

    assert maintenance.repair_facts(facts_table, expected_df) == {"2024-06-02"}
    assert collect_row_counts(facts_table.read()) == collect_row_counts(expected_df)
    assert unaffected_files < list_data_files(facts_table.path)
    assert maintenance.repair_facts(facts_table, expected_df) == set()


def test_compaction_rewrites_only_partitions_with_too_many_files(spark, warehouse):
    staging_table = warehouse.staging.overwrite(
        star.build_staging_rows(events(spark, *HISTORICAL_EVENTS))
    )
    for _ in range(2):
        staging_table.append(
            star.build_staging_rows(events(spark, make_event("copy", "20 13:00")))
        )
    rows_before = collect_row_counts(staging_table.read())
    unaffected_files = list_data_files(staging_table.path, "event_day=2024-06-01")

    assert maintenance.compact(staging_table, tolerated=2) == {"2024-06-20"}
    assert collect_row_counts(staging_table.read()) == rows_before
    assert len(list_data_files(staging_table.path) - unaffected_files) == 1


def test_dimension_compaction_produces_single_file(spark, warehouse):
    logins = [(f"user{i}",) for i in range(20)]
    actors_table = warehouse.actors.overwrite(
        make_dataframe(spark, schemas.ACTORS, logins).repartition(8)
    )
    assert maintenance.compact(actors_table)
    assert collect_row_counts(actors_table.read()) == Counter(logins)
    assert len(list_data_files(actors_table.path)) == 1
    assert not maintenance.compact(actors_table)
