"""Tests for merging batches into tables by key."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.operators.merge import delete_insert, upsert_best_versions, merge_keys
from feedhouse.operators.versions import DeduplicationRule
from feedhouse.sources.tables import Table
from tests.comparison import collect_row_counts
from tests.samples import list_data_files, make_dataframe

SCHEMA = schemas.columns(key=schemas.TEXT, value=schemas.INT, day=schemas.DATE)
FIRST, SECOND, THIRD = (date(2024, 6, day) for day in (1, 2, 3))
MAX_VALUE_RULE = DeduplicationRule("key", ("value",), F.max)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/table", SCHEMA, "day")


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, SCHEMA, values)


def test_delete_insert_replaces_matching_keys_across_partitions(table, rows, any_size):
    retained_rows = [("stays", 1, SECOND), (None, 1, SECOND), ("apart", 1, THIRD)]
    replaced_rows = [("moves", 1, FIRST), ("moves", 2, None), ("changes", 1, SECOND)]
    table.overwrite(rows(*retained_rows, *replaced_rows))
    unchanged_files = list_data_files(table.path, f"day={THIRD}")

    batch = [
        ("moves", 3, THIRD),
        ("changes", 2, SECOND),
        ("changes", 2, SECOND),
        (None, 2, SECOND),
    ]
    delete_insert(table, rows(*batch), "key")
    assert collect_row_counts(table.read()) == Counter(retained_rows + batch)
    assert unchanged_files < list_data_files(table.path)


def test_replaying_batch_duplicates_only_null_keys(table, rows):
    for _ in range(2):
        delete_insert(table, rows(("a", 1, FIRST), (None, 1, FIRST)), "key")
    assert collect_row_counts(table.read(), "key") == {("a",): 1, (None,): 2}


def test_empty_batch_leaves_files_unchanged(table, rows, any_size):
    files_before = list_data_files(table.overwrite(rows(("a", 1, FIRST))).path)
    delete_insert(table, rows(), "key")
    assert list_data_files(table.path) == files_before


def test_delete_insert_overwrites_specified_partitions(table, rows):
    table.overwrite(
        rows(("a", 1, FIRST), (None, 1, SECOND), ("b", 1, THIRD), ("c", 1, THIRD))
    )
    delete_insert(
        table, rows(("b", 2, SECOND)), "key", replacing=[str(FIRST), str(SECOND)]
    )
    assert collect_row_counts(table.read()) == Counter(
        [("b", 2, SECOND), ("c", 1, THIRD)]
    )


def test_merge_keys_inserts_new_keys_and_deduplicates_only_matched_keys(
    spark, tmp_path
):
    def make_actors_df(*logins):
        return make_dataframe(spark, schemas.ACTORS, [(login,) for login in logins])

    table = Table(spark, f"{tmp_path}/actors", schemas.ACTORS)
    files_before = list_data_files(
        table.overwrite(make_actors_df("a", "b", "b", "c", "c", None)).path
    )
    merge_keys(table, make_actors_df("a", "", "", None), "actor_login")
    assert files_before < list_data_files(table.path)
    merge_keys(table, make_actors_df("b"), "actor_login")
    assert collect_row_counts(table.read()) == collect_row_counts(
        make_actors_df("a", "b", "c", "c", "", None)
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_upsert_keeps_best_version_regardless_of_batch_order(
    table, rows, order, any_size
):
    batches = [
        rows(("a", 1, FIRST), ("b", 3, FIRST), ("c", None, None)),
        rows(("a", 2, SECOND), ("a", 2, SECOND), ("b", 1, THIRD)),
        rows(("a", None, THIRD), ("c", 1, SECOND)),
    ]
    for batch_index in order:
        upsert_best_versions(table, batches[batch_index], MAX_VALUE_RULE)
    assert collect_row_counts(table.read()) == Counter(
        [("a", 2, SECOND), ("b", 3, FIRST), ("c", 1, SECOND)]
    )


def test_upsert_of_lower_or_equal_versions_leaves_files_unchanged(table, rows):
    files_before = list_data_files(
        table.overwrite(rows(("a", 2, FIRST), ("b", 2, FIRST))).path
    )
    upsert_best_versions(table, rows(("a", 1, SECOND), ("b", 2, FIRST)), MAX_VALUE_RULE)
    assert list_data_files(table.path) == files_before


def test_upsert_rewrites_only_partitions_with_superseded_versions(
    table, rows, any_size
):
    retained_rows = [
        ("wins", 2, FIRST),
        (None, 1, FIRST),
        ("equal", 1, SECOND),
        ("apart", 1, None),
    ]
    table.overwrite(rows(*retained_rows, ("moves", 1, FIRST), ("", None, None)))
    unchanged_files = list_data_files(table.path, f"day={SECOND}")

    upserted_rows = [
        ("moves", 2, None),
        ("", 1, THIRD),
        (None, 3, FIRST),
        ("new", 1, SECOND),
    ]
    ignored_rows = [("wins", 1, THIRD), ("equal", 1, SECOND), (None, 2, THIRD)]
    upsert_best_versions(
        table, rows(*upserted_rows, *upserted_rows, *ignored_rows), MAX_VALUE_RULE
    )
    upsert_best_versions(table, rows(), MAX_VALUE_RULE)
    assert collect_row_counts(table.read()) == Counter(retained_rows + upserted_rows)
    assert unchanged_files < list_data_files(table.path)


def test_large_batch_is_read_twice_and_written_once(
    spark, table, rows, without_broadcast, written_rows
):
    table.overwrite(rows(("0", 0, FIRST), ("stays", 0, FIRST)))
    written_rows.clear()
    rows_read = spark.sparkContext.accumulator(0)

    def make_counted_row(row_id):
        rows_read.add(1)
        return str(row_id), 1, SECOND

    batch_df = spark.createDataFrame(
        spark.sparkContext.range(100, numSlices=1).map(make_counted_row), SCHEMA
    )
    upsert_best_versions(table, batch_df, MAX_VALUE_RULE)
    assert rows_read.value == 200
    assert [count for _, count in written_rows if count > 1] == [100]
    assert not batch_df.select("key").storageLevel.useDisk
    assert collect_row_counts(table.read(), "day") == {(FIRST,): 1, (SECOND,): 100}
