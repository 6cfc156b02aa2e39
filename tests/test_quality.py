"""Tests for the bronze and silver quality gates and the declared data tests."""

import pytest

from feedhouse import schemas
from feedhouse.operators.cleaning import with_event_date
from feedhouse.operators.quality import QualityError
from feedhouse.plans import checks
from tests.comparison import collect_row_counts
from tests.samples import make_event, events, make_bronze_record, records


@pytest.mark.parametrize("column", schemas.BRONZE_RECORD.names)
def test_bronze_gate_reports_column_and_null_count(spark, column):
    column_names = schemas.BRONZE_RECORD.names
    invalid_record = tuple(
        None if name == column else value
        for name, value in zip(column_names, make_bronze_record("1"))
    )
    with pytest.raises(QualityError, match=rf"failed not_null on {column} \(2\)$"):
        checks.BRONZE_GATE.enforce(
            records(spark, make_bronze_record("2"), invalid_record, invalid_record)
        )


def test_bronze_gate_ignores_null_nested_fields(spark):
    assert (
        checks.BRONZE_GATE.enforce(
            records(spark, make_bronze_record("1", login=None, repo=None))
        )
        == 1
    )


def test_gate_reports_missing_column(spark):
    with pytest.raises(QualityError, match="missing column event_date"):
        checks.SILVER_GATE.enforce(events(spark, make_event("1")))


def test_silver_gate_reports_all_failed_checks(spark):
    events_df = events(
        spark,
        *[make_event("1")] * 3,
        make_event("2", type="WatchEvent"),
        make_event("3", login=None),
    )
    with pytest.raises(QualityError) as exc_info:
        checks.SILVER_GATE.enforce(with_event_date(events_df))
    for message in (
        "unique on id (2)",
        "allowed_values on type (1)",
        "not_null on actor_login (1)",
    ):
        assert message in str(exc_info.value)


def test_empty_dataframe_passes_all_checks(spark):
    assert checks.SILVER_GATE.enforce(with_event_date(events(spark))) == 0


def test_unique_and_accepted_values_tests_count_distinct_non_null_violations(spark):
    reviews = [make_event("1", type="PullRequestReviewEvent")] * 3
    source_df = events(spark, *reviews, make_event(None), make_event(None, type=None))
    failed_df = checks.run_data_tests({"source": source_df}).filter("not passed")
    assert set(
        collect_row_counts(failed_df, "column_name", "test_name", "failures")
    ) == {
        ("id", "not_null", 2),
        ("id", "unique", 1),
        ("type", "not_null", 1),
        ("type", "accepted_values", 1),
    }


def test_enforce_data_tests_reports_all_failures(spark):
    checks.enforce_data_tests({"source": events(spark, make_event("1"))})
    with pytest.raises(QualityError) as exc_info:
        checks.enforce_data_tests(
            {"source": events(spark, make_event("1"), make_event("1", repo=None))}
        )
    assert "unique on source.id (1)" in str(exc_info.value)
    assert "not_null on source.repo_name (1)" in str(exc_info.value)
