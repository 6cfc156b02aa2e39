"""Data quality checks: the silver job's two quality gates and the warehouse data tests."""

import logging
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedhouse import schemas
from feedhouse.functions.event_types import SILVER_TYPES, WAREHOUSE_TYPES
from feedhouse.operators.contract import REQUIRED_KEYS
from feedhouse.operators.quality import (
    QualityError,
    CheckSuite,
    accepted_values,
    allowed_values,
    not_null,
    one_row_per,
    unique,
)

log = logging.getLogger(__name__)

BRONZE_GATE = CheckSuite(
    "bronze gate", tuple(not_null(column) for column in REQUIRED_KEYS)
)

SILVER_GATE = CheckSuite(
    "silver gate",
    (
        *(not_null(column) for column in schemas.SILVER.names),
        allowed_values("type", SILVER_TYPES),
        one_row_per("id"),
    ),
)

DATA_TESTS = (
    CheckSuite(
        "source",
        (
            not_null("id"),
            unique("id"),
            not_null("type"),
            accepted_values("type", WAREHOUSE_TYPES),
            not_null("actor_login"),
            not_null("repo_name"),
            not_null("created_at_ts"),
        ),
    ),
    CheckSuite(
        "staging",
        (
            not_null("event_id"),
            unique("event_id"),
            not_null("event_type"),
            accepted_values("event_type", WAREHOUSE_TYPES),
            not_null("actor_login"),
            not_null("repo_name"),
            not_null("created_at_ts"),
            not_null("event_day"),
        ),
    ),
    CheckSuite("dim_actors", (not_null("actor_login"), unique("actor_login"))),
    CheckSuite("dim_repos", (not_null("repo_name"), unique("repo_name"))),
    CheckSuite("dim_event_types", (not_null("event_type"), unique("event_type"))),
    CheckSuite("fact", (not_null("event_id"), unique("event_id"))),
)

# Maps a suite name in DATA_TESTS to the DataFrame it validates.
Relations = Mapping[str, DataFrame]


def run_data_tests(relations: Relations) -> DataFrame:
    """Return the result of every test declared for the relations, without stopping on failure."""
    return _apply_and_union(relations, CheckSuite.report).select(
        "relation",
        "column_name",
        col("check_name").alias("test_name"),
        "failures",
        "passed",
    )


def enforce_data_tests(relations: Relations) -> None:
    """Run all tests and, if any fail, raise :class:`QualityError` listing the failures."""
    results = run_data_tests(relations).collect()
    failed_tests = [
        f"{result.test_name} on {result.relation}.{result.column_name} ({result.failures})"
        for result in results
        if not result.passed
    ]
    log.info(
        "%d of %d data tests passed", len(results) - len(failed_tests), len(results)
    )
    if failed_tests:
        raise QualityError(f"data tests: failed {', '.join(failed_tests)}")


def find_duplicate_keys(relations: Relations) -> DataFrame:
    """Return the keys that fail ``unique`` tests."""
    violations = _apply_and_union(
        relations, lambda suite, df: suite.failing_values(df, "unique")
    )
    return violations.select("relation", col("value").alias("key_value"), "occurrences")


def find_unaccepted_types(relations: Relations) -> DataFrame:
    """Return the source and staging event types that fail ``accepted_values`` tests."""
    violations = _apply_and_union(
        relations, lambda suite, df: suite.failing_values(df, "accepted_values")
    )
    return violations.select(
        "relation",
        col("value").alias("event_type"),
        col("occurrences").alias("row_count"),
    )


def find_rows_with_nulls(relations: Relations) -> DataFrame:
    """Return source and staging events that fail ``not_null`` tests, one row per null column."""

    def find_null_violations(suite: CheckSuite, df: DataFrame) -> DataFrame:
        violations = suite.failing_rows(df, "not_null")
        return violations.withColumnsRenamed(
            {"id": "event_id", "type": "event_type"}
        ).select(
            "column_name",
            "event_id",
            "event_type",
            "actor_login",
            "repo_name",
            "created_at_ts",
        )

    return _apply_and_union(relations, find_null_violations)


def _apply_and_union(
    relations: Relations, apply_suite: Callable[[CheckSuite, DataFrame], DataFrame]
) -> DataFrame:
    suites_by_name = {suite.name: suite for suite in DATA_TESTS}
    results = (
        apply_suite(suites_by_name[name], df).select(lit(name).alias("relation"), "*")
        for name, df in relations.items()
    )
    return reduce(DataFrame.unionByName, results)
