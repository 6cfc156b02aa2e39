"""Key range pruning: filter a large table to the rows that can match a batch before joining.

Ids increase over time and files are sorted by id, so Spark can skip most of a table using min/max
statistics. A batch is mostly recent ids, with a few much older ones. A single range would span
the whole table, so the ids are split into several ranges at the largest gaps.
"""

import math
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    length,
    lit,
    log2,
    nvl2,
    percentile_approx,
    signum,
    when,
)

from feedhouse.functions.evaluation import compute_once
from feedhouse.operators.joins import fits_broadcast

MAX_RANGES = 64

_BUCKETS_PER_DOUBLING = 64
_MAX_NUMERIC_DIGITS = 38
_MAX_LINEAR_SEARCH_RANGES = 4


def filter_by_key_ranges(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows whose key is in the batch, using predicate pushdown."""
    if fits_broadcast(df):
        return df
    pruned_df = df.filter(
        _in_any_range(
            col(key), _merge_overlapping_ranges(compute_key_ranges(batch, key))
        )
    )
    # In a join on the raw key column, Spark would needlessly infer this long filter for the batch.
    return compute_once(pruned_df, **{key: col(key)})


def compute_key_ranges(batch: DataFrame, key: str) -> list[tuple]:
    """Return at most :data:`MAX_RANGES` (min, max) key ranges that cover the batch.

    Keys are grouped into buckets that widen with distance from the median, so the bucket count is
    bounded by the number of key digits. Non-numeric keys share one bucket. Strings of different
    lengths do not sort numerically, so a change in length is treated as an infinite gap.
    """
    numeric_key = when(length(key) <= _MAX_NUMERIC_DIGITS, col(key)).try_cast(
        "decimal(38, 0)"
    )
    keys = batch.filter(col(key).isNotNull()).select(
        key, numeric_key.cast("double").alias("number")
    )
    median = keys.select(percentile_approx("number", 0.5, 100)).first()[0]
    distance = col("number") - (median or 0.0)
    bucket_id = signum(distance) * floor(
        _BUCKETS_PER_DOUBLING * log2(1 + F.abs(distance))
    )
    key_length = nvl2("number", length(key), lit(0))
    bucket_stats = keys.groupBy(
        key_length.alias("length"), coalesce(bucket_id, lit(0))
    ).agg(
        *(F.min(key).alias("least"), F.max(key).alias("greatest")),
        *(F.min("number").alias("start"), F.max("number").alias("end")),
    )
    buckets = sorted(bucket_stats.collect())
    gap_indices = sorted(
        range(1, len(buckets)), key=lambda i: -_gap(buckets[i - 1], buckets[i])
    )
    split_points = sorted({0, *gap_indices[: MAX_RANGES - 1], len(buckets)})
    groups = [buckets[start:end] for start, end in pairwise(split_points)]
    return [
        (min(b.least for b in group), max(b.greatest for b in group))
        for group in groups
    ]


def _gap(lower: Row, upper: Row) -> float:
    return upper.start - lower.end if lower.length == upper.length else math.inf


def _merge_overlapping_ranges(ranges: list[tuple]) -> list[tuple]:
    """Merge overlapping ranges into sorted, disjoint ranges that cover the same keys."""
    merged: list[tuple] = []
    for min_key, max_key in sorted(ranges):
        if merged and min_key <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], max_key)
        else:
            merged.append((min_key, max_key))
    return merged


def _in_any_range(value: Column, ranges: list[tuple]) -> Column:
    """Test membership in sorted, disjoint ranges. Binary search limits the comparisons per row."""
    if len(ranges) <= _MAX_LINEAR_SEARCH_RANGES:
        return reduce(or_, (value.between(*bounds) for bounds in ranges), lit(False))
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    in_lower = (value <= lower[-1][1]) & _in_any_range(value, lower)
    in_upper = (value >= upper[0][0]) & _in_any_range(value, upper)
    return in_lower | in_upper
