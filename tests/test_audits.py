"""Test audit edge cases against manually computed results."""

from feedhouse.audits import archives as archive_audits
from feedhouse.audits.records import detect_volume_anomalies
from feedhouse.operators.contract import validate_fetches
from tests.comparison import collect_row_counts
from tests.samples import make_archive_tables, at, make_dataframe, make_archive_line


def test_key_inventory_counts_each_path_once_per_line(spark):
    dotted_key_line = '{"a.b": 1, "a": {"b": 2.5, "c": {"deeper": 1}}}'
    duplicate_key_line = '{"a": 1, "a": {"b": 1e400, "": null}, "A": [{"b": true}]}'
    tables = make_archive_tables(
        spark,
        (
            1,
            "02 10:00",
            "02 11:05",
            200,
            [dotted_key_line, dotted_key_line, duplicate_key_line, "[]"],
        ),
    )
    inventory_df = archive_audits.build_key_inventory(*tables)
    assert set(collect_row_counts(inventory_df, "path", "json_type", "line_count")) == {
        ("a", "object", 3),
        ("a.b", "number", 3),
        ("a.c", "object", 2),
        ("a.", "null", 1),
        ("A", "array", 1),
    }


def test_coverage_gaps_include_unfetched_hours_and_range_boundaries(spark):
    tables = make_archive_tables(
        spark,
        (1, "02 10:00", "02 11:05", 404, []),
        (2, "02 11:00", "02 12:05", 200, []),
        (3, "02 13:00", "02 14:05", 200, ["[]"]),
        (4, "02 15:00", "02 16:05", 500, []),
        (5, "02 15:00", "02 16:15", 200, [make_archive_line("1")]),
        (6, "02 17:00", "02 18:05", None, []),
    )
    assert set(
        collect_row_counts(archive_audits.find_coverage_gaps(validate_fetches(*tables)))
    ) == {
        (at("02 10:00"), at("02 10:00"), 1, 1, 0),
        (at("02 12:00"), at("02 14:00"), 3, 1, 1),
        (at("02 16:00"), at("02 17:00"), 2, 1, 0),
    }


def test_flags_hourly_volume_only_beyond_factor_of_three_from_baseline(spark):
    last_day_counts = {0: 9, 1: 10, 2: 0, 3: 1}
    hours = [
        f"0{day} 0{hour}:00" for day in range(1, 8) for hour in last_day_counts
    ] * 3
    hours += [
        f"08 0{hour}:00"
        for hour, count in last_day_counts.items()
        for _ in range(count)
    ]
    records_df = make_dataframe(
        spark, "archive_hour timestamp_ntz", [(at(hour),) for hour in hours]
    )
    classified_df = (
        detect_volume_anomalies(records_df)
        .filter("status != 'unknown'")
        .orderBy("archive_hour")
    )
    assert [row.status for row in classified_df.collect()] == [
        "normal",
        "spike",
        "drop",
        "normal",
    ]
