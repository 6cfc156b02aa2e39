"""Test audit queries on small synthetic inputs against manually computed results."""

from collections import Counter
from datetime import date

from feedhouse.audits import queries
from tests.samples import (
    at,
    make_event,
    make_landed_record,
    make_archive_line,
    make_staged_event,
)


def test_silver_funnel_accounts_for_every_record(result_of):
    records = [
        *[make_landed_record("1")] * 2,
        make_landed_record("2", "2024-06-22T11:59:59Z", login=""),
        make_landed_record("3", login=None, type="WatchEvent"),
        make_landed_record("4", "soon"),
        make_landed_record("5", type="pushevent"),
        make_landed_record("1", hour="22 13:00"),
        make_landed_record("5", "2024-06-22T13:00:00Z", hour="22 13:00"),
    ]
    assert result_of(queries.silver_funnel, bronze_events=records) == Counter(
        [(at("22 12:00"), 6, 2, 1, 3, 2, 2, 1), (at("22 13:00"), 2, 0, 0, 2, 2, 1, 1)]
    )


def test_duplicates_conflict_only_if_raw_values_differ(result_of):
    records = [
        make_landed_record("once"),
        *[make_landed_record("same", login=None)] * 2,
        make_landed_record("respelled"),
        make_landed_record("respelled", "2024-06-22 12:00:00", hour="22 14:00"),
    ]
    assert result_of(queries.duplicate_id_conflicts, bronze_events=records) == Counter(
        [
            ("same", 2, 1, False, 1, at("22 12:00"), at("22 12:00")),
            ("respelled", 2, 2, True, 2, at("22 12:00"), at("22 14:00")),
        ]
    )


def test_detects_name_collisions_by_spelling_or_id(result_of):
    records = [
        make_landed_record("1"),
        make_landed_record("2", login=" Ann"),
        make_landed_record("3", login="\tann", repo_id=9),
    ]
    assert result_of(queries.name_collisions, bronze_events=records) == Counter(
        [("actor", "ann", 2, 1, 2), ("repo", "ann/app", 1, 2, 3)]
    )


def test_event_is_lost_if_all_rows_arrive_at_least_two_clock_hours_late(result_of):
    source = [
        make_event("in time", "22 12:00", loaded="22 13:59"),
        make_event("lost", "22 11:59", loaded="22 13:00"),
        make_event("lost", "22 11:00", loaded="22 16:00"),
        make_event("corrected", "20 12:00"),
        make_event("corrected", "22 14:00"),
        make_event(None, "01 12:00"),
    ]
    assert result_of(queries.late_events_lost, warehouse_events=source) == Counter(
        [("lost", 2, at("22 11:00"), at("22 13:00"))]
    )


def test_longer_lookback_windows_miss_fewer_rows(result_of):
    source = [
        make_event(None, created_at)
        for created_at in ("22 12:00", "22 10:59", "21 13:00", "18 12:59", None)
    ]
    missed_by_lookback = {1: 3, 2: 3, 3: 2, 6: 2, 12: 2, 24: 1, 48: 1, 96: 1}
    assert result_of(queries.lookback_coverage, warehouse_events=source) == Counter(
        (date(2024, 6, 22), hours, 4, n_missed, n_missed / 4)
        for hours, n_missed in missed_by_lookback.items()
    )


def test_quality_profile_reports_metrics_per_column(result_of):
    source = [
        make_event("1", repo=None),
        make_event("1", None, "", None),
        make_event("2", "01 12:00", "", None),
    ]
    assert result_of(queries.quality_profile, warehouse_events=source) == Counter(
        [
            ("id", 3, 0, 0, 2, 2),
            ("type", 3, 0, 0, 1, 3),
            ("actor_login", 3, 0, 2, 2, 2),
            ("repo_name", 3, 3, 0, 0, 0),
            ("created_at_ts", 3, 1, 0, 2, 1),
            ("loaded_at", 3, 0, 0, 1, 3),
        ]
    )


def test_reconciliation_compares_distinct_row_versions(result_of):
    source = [
        *[make_event("same", login=None)] * 2,
        make_event("new"),
        make_event("changed"),
        make_event(None),
    ]
    staging = [make_staged_event("same", login=None), make_staged_event("gone")]
    staging += [make_staged_event("changed"), make_staged_event("changed", None)]
    actual = result_of(
        queries.source_staging_reconciliation,
        warehouse_events=source,
        stored_staging=staging,
    )
    assert actual == Counter(
        [
            ("new", "missing_in_staging", 1, 0),
            ("gone", "missing_in_source", 0, 1),
            ("changed", "different", 1, 2),
        ]
    )


def test_fact_integrity_audit_counts_each_violation_type(result_of):
    day, hour = date(2024, 6, 22), at("22 12:00")
    facts = [
        ("1", "ann", "PushEvent", "Code", "ann/app", at("22 12:30"), day, hour),
        ("2", "bo", "WatchEvent", "Code", None, at("22 13:00"), day, hour),
        (None, "ann", None, None, "bo/lib", None, None, None),
    ]
    actual = result_of(
        queries.fact_integrity_audit,
        stored_facts=facts,
        stored_staging=[make_staged_event("1")] * 2,
        stored_actors=[("ann",)] * 2,
        stored_repos=[("ann/app",)],
    )
    assert actual == Counter([(day, 2, 1, 1, 0, 1, 1, 1), (None, 1, 0, 0, 1, 0, 0, 0)])


def test_replacement_archive_is_compared_with_last_accepted_fetch(result_of):
    lines_by_fetch = {
        1: [
            make_archive_line("a"),
            make_archive_line("b"),
            make_archive_line("b"),
            make_archive_line("c"),
        ],
        2: ["{"],
        3: [make_archive_line("a"), make_archive_line("d")],
    }
    fetch_rows = [
        (fetch_id, at("22 12:00"), at(f"22 13:0{fetch_id}"), 200)
        for fetch_id in lines_by_fetch
    ]
    line_rows = [
        (fetch_id, *numbered_line)
        for fetch_id, lines in lines_by_fetch.items()
        for numbered_line in enumerate(lines)
    ]
    actual = result_of(
        queries.archive_replacement_changes,
        archive_fetches=fetch_rows,
        archive_lines=line_rows,
    )
    assert actual == Counter([(at("22 12:00"), 1, 3, 1, 1, 2)])
