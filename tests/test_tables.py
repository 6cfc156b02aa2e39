"""Tests for lake tables and staged writes, including recovery from interrupted runs."""

import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from feedhouse import schemas
from feedhouse.sources.locations import Location
from feedhouse.sources.snapshots import replace_snapshot
from feedhouse.sources.tables import (
    WHOLE_TABLE,
    StagedWrite,
    Table,
    IncompleteTableError,
)
from tests.comparison import collect_row_counts
from tests.samples import Stop, list_data_files, make_dataframe

SCHEMA = schemas.columns(key=schemas.TEXT, day=schemas.DATE)
FIRST, SECOND, THIRD = (date(2024, 6, day) for day in (1, 2, 3))
EXISTING_ROWS = [("a", FIRST), ("b", SECOND), ("", None), (None, None)]


@pytest.fixture
def missing(spark, tmp_path):
    return Table(spark, f"{tmp_path}/table", SCHEMA, "day")


@pytest.fixture
def table(spark, missing):
    return missing.overwrite(make_dataframe(spark, SCHEMA, EXISTING_ROWS))


def test_overwrite_replaces_all_existing_rows(spark, missing):
    table = missing.overwrite(make_dataframe(spark, SCHEMA, [("old", THIRD)]))
    assert collect_row_counts(
        table.overwrite(make_dataframe(spark, SCHEMA, EXISTING_ROWS * 2)).read()
    ) == Counter(EXISTING_ROWS * 2)


def test_failed_overwrite_preserves_existing_rows(table):
    failing_df = table.read().withColumn("key", raise_error("bad input").cast("string"))
    with pytest.raises(PySparkException, match="bad input"):
        table.overwrite(failing_df)
    assert collect_row_counts(table.read()) == Counter(EXISTING_ROWS)


def test_snapshot_is_written_in_requested_format(spark, tmp_path):
    for rows in ([("old", THIRD)], EXISTING_ROWS):
        snapshot_df = replace_snapshot(
            make_dataframe(spark, SCHEMA, rows), f"{tmp_path}/copy", "orc"
        )
    assert (
        collect_row_counts(snapshot_df)
        == collect_row_counts(spark.read.orc(f"{tmp_path}/copy"))
        == Counter(EXISTING_ROWS)
    )


def test_missing_table_rejects_reads_but_allows_merges(missing):
    assert not missing.exists()
    assert missing.recovered_rows().schema == SCHEMA
    assert missing.recovered_rows().isEmpty()
    with pytest.raises(IncompleteTableError):
        missing.read()


def test_table_without_success_marker_rejects_reads_and_merges(spark, table):
    Path(table.path, "_SUCCESS").unlink()
    files_before = list_data_files(table.path)
    for operation in (
        table.read,
        table.recovered_rows,
        lambda: table.revise(make_dataframe(spark, SCHEMA, [])),
    ):
        with pytest.raises(IncompleteTableError):
            operation()
    assert list_data_files(table.path) == files_before


def test_staged_write_overwrites_clears_and_appends_to_partitions(spark, table):
    untouched_files = list_data_files(table.path, f"day={SECOND}")
    new_rows = [("c", FIRST), ("d", SECOND), ("e", THIRD)]
    table.revise(make_dataframe(spark, SCHEMA, new_rows), replacing=[str(FIRST), None])
    assert collect_row_counts(table.read()) == Counter([*new_rows, ("b", SECOND)])
    assert collect_row_counts(spark.read.parquet(table.path)) == collect_row_counts(
        table.read()
    )
    assert untouched_files < list_data_files(table.path)
    assert not any(Path(f"{table.path}.revisions").iterdir())


def test_uncommitted_staged_write_is_rolled_back(spark, table):
    with pytest.raises(Stop), StagedWrite(table) as staged_write:
        staged_write.draft.append(make_dataframe(spark, SCHEMA, [("c", FIRST)]))
        raise Stop
    assert collect_row_counts(table.read()) == Counter(EXISTING_ROWS)
    assert not any(Path(f"{table.path}.revisions").iterdir())


@pytest.mark.parametrize("replacing", [[str(FIRST)], [WHOLE_TABLE]])
def test_failure_after_deleting_old_files_does_not_lose_rows(
    spark, table, monkeypatch, replacing
):
    existing_df = (
        table.read()
        if WHOLE_TABLE in replacing
        else table.read().filter(f"day = '{FIRST}'")
    )

    def delete_partition_then_fail(*_args):
        shutil.rmtree(f"{table.path}/day={FIRST}")
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "_apply", delete_partition_then_fail)
        table.revise(
            existing_df.union(make_dataframe(spark, SCHEMA, [("c", FIRST)])), replacing
        )

    assert table.exists()
    with pytest.raises(IncompleteTableError):
        table.read()
    assert collect_row_counts(table.recovered_rows()) == Counter(
        [*EXISTING_ROWS, ("c", FIRST)]
    )


@pytest.mark.parametrize("start", ["missing", "table"])
def test_failure_between_file_moves_does_not_duplicate_rows(
    spark, request, monkeypatch, start
):
    target = request.getfixturevalue(start)
    initial_counts = collect_row_counts(target.recovered_rows())
    new_rows = [("c", date(2024, 6, day)) for day in range(1, 7)]
    remaining_moves = iter(range(3))
    original_move_into = Location.move_into

    def fail_after_three_moves(location, folder):
        if next(remaining_moves, None) is None:
            raise Stop
        original_move_into(location, folder)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Location, "move_into", fail_after_three_moves)
        target.revise(make_dataframe(spark, SCHEMA, new_rows))

    target.revise(make_dataframe(spark, SCHEMA, [("d", FIRST)]))
    assert collect_row_counts(target.read()) == initial_counts + Counter(
        [*new_rows, ("d", FIRST)]
    )


def test_partition_directories_match_partition_column_values(spark, tmp_path):
    schema = schemas.columns(value=schemas.INT, word=schemas.TEXT)
    partition_values = {"plain", "a=b/c 100%", None}
    table = Table(spark, f"{tmp_path}/words", schema, "word")
    assert table.partitions() == set()
    table.overwrite(make_dataframe(spark, schema, enumerate(partition_values)))
    assert table.partitions() == table.partitions_of(table.read()) == partition_values
