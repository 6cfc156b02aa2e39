"""Tests for the shared column expressions."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from feedhouse.functions import times
from feedhouse.functions.event_types import category_of, fact_category
from feedhouse.functions.names import clean_name, is_app_account, owner_of
from feedhouse.session import setting
from tests.samples import make_dataframe


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Kathmandu"])
def any_time_zone(request, spark):
    with setting(spark, "spark.sql.session.timeZone", request.param):
        yield


def assert_maps(spark, column_fn, expected, value_type="string"):
    df = make_dataframe(spark, f"value {value_type}", [(value,) for value in expected])
    assert dict(df.select("value", column_fn(col("value"))).collect()) == expected


def test_parse_time_accepts_only_iso_timestamps_and_normalizes_to_utc(
    spark, any_time_zone
):
    noon = datetime(2024, 6, 22, 12)
    expected = {
        "2024-06-22T12:00:00Z": noon,
        "2024-06-22 12:00:00": noon,
        "2024-06-22T17:30:00+05:30": noon,
        "2024-06-22T11:30:00-00:30": noon,
        "2024-06-22T05:00:00-0700": noon,
        "2024-06-23T00:00+12": noon,
        "2024-06-22T12:00:00.250Z": noon.replace(microsecond=250_000),
        "2024-06-22T12:00:00,5Z": noon.replace(microsecond=500_000),
        "2024-06-22T12Z": noon,
        "2024-06-22 12": noon,
        "20240622T120000Z": noon,
        "20240622T1330+0130": noon,
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "",
        "now",
        "2024",
        "12:00",
        "22/06/2024 12:00",
        "2024-06-31T12:00:00Z",
        None,
    ]
    invalid += [
        "2024-06-22T25:00:00Z",
        "2024-06-22T12:00:00Z\n",
        "2024-06-22T12:00:00 UTC",
    ]
    invalid += ["20240631T12Z", "2024-06-22T1", "2024-06-22T12:Z", "20240622"]
    assert_maps(spark, times.parse_time, expected | dict.fromkeys(invalid))


def test_hour_and_week_truncation_ignores_session_time_zone(spark, any_time_zone):
    new_york_dst_gap = datetime(2024, 3, 10, 2, 30)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    expected_hours = {
        new_york_dst_gap: datetime(2024, 3, 10, 2),
        pre_epoch: datetime(1969, 12, 31, 23),
        None: None,
    }
    assert_maps(spark, times.hour_floor, expected_hours, "timestamp_ntz")

    def floor_to_hour_bucket(timestamp):
        return times.time_bucket_start(
            times.time_bucket_index(timestamp, times.HOUR), times.HOUR
        )

    assert_maps(spark, floor_to_hour_bucket, expected_hours, "timestamp_ntz")
    expected_weeks = {
        new_york_dst_gap: date(2024, 3, 4),
        datetime(2024, 3, 11): date(2024, 3, 11),
    }
    assert_maps(spark, times.week_start, expected_weeks, "timestamp_ntz")


def test_timezone_aware_datetime_is_converted_to_utc(spark, any_time_zone):
    timestamp = datetime(2024, 6, 22, 14, tzinfo=timezone(timedelta(hours=2)))
    row = (
        spark.range(1)
        .select(times.timestamp_literal(timestamp), times.to_utc_ntz(lit(timestamp)))
        .first()
    )
    assert list(row) == [datetime(2024, 6, 22, 12)] * 2


def test_seconds_between_floors_positive_and_negative_durations(spark):
    start = datetime(2024, 6, 22, 12)
    expected = {
        start + timedelta(seconds=offset): offset // 1
        for offset in (-1.5, -0.5, 0, 0.5, 3600)
    }

    def seconds_since_start(end):
        return times.seconds_between(times.timestamp_literal(start), end)

    assert_maps(spark, seconds_since_start, expected, "timestamp_ntz")


def test_clean_name_lowercases_and_trims_only_spaces(spark):
    expected = {
        " Bob ": "bob",
        "\tA": "\ta",
        "\xa0A": "\xa0a",
        "  ": "",
        "ÉЖ": "éж",
        None: None,
    }
    assert_maps(spark, clean_name, expected)


def test_is_app_account_matches_bot_suffix(spark):
    expected = {
        "ci[bot]": True,
        "CI[BOT]": True,
        "[bot]x": False,
        "a[bot]\n": False,
        "": False,
    }
    assert_maps(spark, is_app_account, expected)


def test_owner_of_returns_text_before_first_slash(spark):
    assert_maps(spark, owner_of, {"a/b": "a", "a/b/c": "a", "a": "a", "/b": "", "": ""})


def test_event_types_map_to_categories(spark):
    expected = {
        **dict.fromkeys(["PushEvent", "CreateEvent", "ReleaseEvent"], "Code"),
        **dict.fromkeys(["PullRequestEvent", "PullRequestReviewCommentEvent"], "PR"),
        **dict.fromkeys(["IssuesEvent", "IssueCommentEvent"], "Issue"),
        **dict.fromkeys(["PullRequestReviewEvent", "pushevent", "", None], "Other"),
    }
    assert_maps(spark, category_of, expected)
    assert_maps(spark, fact_category, expected | {None: None})
