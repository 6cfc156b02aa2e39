"""Tests for pruning a table by the key ranges of a batch."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, date_add, lit, xxhash64

from feedhouse import schemas
from feedhouse.operators.key_ranges import (
    MAX_RANGES,
    compute_key_ranges,
    filter_by_key_ranges,
)
from feedhouse.sources.tables import Table
from tests.samples import list_data_files, make_dataframe


def test_range_filter_stays_selective_with_sparse_old_ids(
    spark, tmp_path, without_broadcast
):
    """The old ids span many partitions, and ids grow from five to six digits in the last days."""
    day = date_add(lit("2024-01-01").cast("date"), (col("id") / 5000).cast("int"))
    df = spark.range(101_000).select(col("id").cast("string"), day.alias("day"))
    schema = schemas.columns(id=schemas.TEXT, day=schemas.DATE)
    table = Table(spark, str(tmp_path), schema, "day", sort_by="id")
    table.overwrite(df.orderBy(xxhash64("id")))

    keys = [7, *range(10_000, 90_000, 2000), *range(99_000, 101_000)]
    batch_df = make_dataframe(spark, "id string", [(str(key),) for key in keys])
    assert (
        len(keys)
        <= filter_by_key_ranges(table.read(), batch_df, "id").count()
        < 0.03 * 101_000
    )
    for file in list_data_files(table.path):
        stored_keys = pq.ParquetFile(file).read()["id"].to_pylist()
        assert stored_keys == sorted(stored_keys)


@pytest.mark.parametrize(
    "odd_keys", [[], ["", " 5", "-3", "007", "1e3", "NaN", "9" * 50, "é"]]
)
def test_ranges_cover_all_non_null_keys(spark, odd_keys):
    rng = random.Random(0)
    keys = [
        *(str(rng.randrange(10 ** rng.randint(1, 25))) for _ in range(2000)),
        *odd_keys,
    ]
    ranges = compute_key_ranges(
        make_dataframe(spark, "id string", [(key,) for key in (*keys, None)]), "id"
    )
    assert len(ranges) == MAX_RANGES
    assert all(any(lower <= key <= upper for lower, upper in ranges) for key in keys)


def test_filter_is_exact_for_lexicographically_overlapping_ranges(
    spark, without_broadcast
):
    keys = [
        str(key) for key in (*range(20, 24), *range(215, 260), *range(3000, 9000, 61))
    ]
    batch_df = make_dataframe(spark, "id string", [(key,) for key in keys])
    df = spark.range(10_000).select(col("id").cast("string"))
    ranges = compute_key_ranges(batch_df, "id")
    expected = [
        key
        for key in map(str, range(10_000))
        if any(lower <= key <= upper for lower, upper in ranges)
    ]
    assert [
        row.id for row in filter_by_key_ranges(df, batch_df, "id").collect()
    ] == expected
    assert filter_by_key_ranges(df, batch_df.limit(0), "id").isEmpty()


def test_batch_with_only_null_keys_has_no_ranges(spark):
    assert compute_key_ranges(make_dataframe(spark, "id long", [(None,)]), "id") == []
