"""Test the cleaning rules that turn bronze records into silver events."""

from collections import Counter
from datetime import date

import pytest

from feedhouse.operators import cleaning
from tests.comparison import collect_row_counts
from tests.samples import at, make_bronze_record, records


def test_flattens_normalizes_and_converts_events_to_utc(spark):
    raw_df = records(
        spark, make_bronze_record("1", "2024-06-23T01:00:00+02:00", " Ann ", "ANN/App ")
    )
    expected = ("1", "PushEvent", "ann", "ann/app", at("22 23:00"), date(2024, 6, 22))
    assert collect_row_counts(cleaning.clean_events(raw_df)) == Counter([expected])


def test_keeps_empty_names_and_drops_null_names(spark):
    raw_df = records(
        spark,
        make_bronze_record("1", login="  "),
        make_bronze_record("2", login=None),
        make_bronze_record("3", repo=None),
    )
    assert collect_row_counts(
        cleaning.clean_events(raw_df), "id", "actor_login"
    ) == Counter([("1", "")])


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedup_keeps_earliest_valid_record_regardless_of_order(spark, partitions):
    raw_df = records(
        spark,
        make_bronze_record("1", "2024-06-22T09:00:00Z", type="WatchEvent"),
        make_bronze_record("1", "2024-06-22T12:00:00Z", login="ann"),
        make_bronze_record("1", "2024-06-22T11:00:00Z", login="Cy"),
        make_bronze_record("1", "2024-06-22T11:00:00Z", login="bo"),
        make_bronze_record("1", "soon"),
    )
    deduplicated_df = cleaning.clean_events(raw_df.repartition(partitions))
    assert collect_row_counts(
        deduplicated_df, "actor_login", "created_at_ts"
    ) == Counter([("bo", at("22 11:00"))])


def test_rejected_records_report_first_failed_rule(spark, any_size):
    raw_df = records(
        spark,
        make_bronze_record(None),
        make_bronze_record("1", "soon", login=None, repo=None),
        make_bronze_record("2", "soon", repo=None),
        make_bronze_record("3", "soon", type="WatchEvent"),
        make_bronze_record("4", type="PullRequestEvent"),
        make_bronze_record("5", type=None),
        *[make_bronze_record("4")] * 3,
        make_bronze_record("4", login="bo"),
    )
    assert collect_row_counts(
        cleaning.get_rejected_events(raw_df), "id", "actor_login", "reason"
    ) == {
        (None, "ann", "null_id"): 1,
        ("1", None, "null_actor"): 1,
        ("2", "ann", "null_repo"): 1,
        ("3", "ann", "bad_time"): 1,
        ("4", "ann", "disallowed_type"): 1,
        ("5", "ann", "null_type"): 1,
        ("4", "ann", "duplicate"): 2,
        ("4", "bo", "duplicate"): 1,
    }
