"""Skew-resistant lookup joins for large DataFrames in which a few hot keys may dominate."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from feedhouse.functions.evaluation import estimate_size_bytes
from feedhouse.session import get_shuffle_partitions

# A key is hot if it has the minimum row count and either reaches the minimum share of all rows
# or would fill half a shuffle partition.
HOT_KEY_MIN_SHARE = 0.01
HOT_KEY_MIN_ROWS = 1000

_SALT_COLUMN = "_salt"
_SKETCH_GROUPS = 64
_MAX_SKETCH_COUNTERS = 1_000_000

JoinKey = str | Sequence[str]


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast join threshold."""
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return estimate_size_bytes(rows) <= int(number) * 1024 ** ("", *"kmgtp").index(unit)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: JoinKey, how: str = "inner"
) -> DataFrame:
    """Join with a lookup table without sending all rows of a hot key to one task.

    The lookup is broadcast if it fits within the threshold. Otherwise, hot keys are salted.
    ``how`` is inner, left, left_semi or left_anti; for the last two the lookup may contain any
    number of duplicate keys.
    """
    is_semi_or_anti = how in ("left_semi", "left_anti")
    if is_semi_or_anti:
        lookup = lookup.select(*_get_key_columns(key))
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), _get_key_columns(key), how)
    return SaltedRows(rows, key).join(
        lookup.distinct() if is_semi_or_anti else lookup, how
    )


def estimate_frequent_items(
    rows: DataFrame, value: Column, k: int, counters: int
) -> DataFrame:
    """Return the non-null ``total`` and the approximate ``top`` k items with counts, if any exist.

    Count error is at most ``3.5 / counters`` of the total. Each task builds a sketch of size
    ``counters``, and the sketches are merged in two stages so that no task receives them all.
    """
    sketch_size = lit(counters)
    sketches = (
        rows.select(
            value.alias("value"), (spark_partition_id() % _SKETCH_GROUPS).alias("group")
        )
        .filter(col("value").isNotNull())
        .groupBy("group")
        .agg(
            F.count("*").alias("total"),
            call_function("approx_top_k_accumulate", col("value"), sketch_size).alias(
                "sketch"
            ),
        )
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), sketch_size)
    top_k = call_function("approx_top_k_estimate", merged_sketch, lit(k))
    return sketches.groupBy(lit(True)).agg(
        F.sum("total").alias("total"), top_k.alias("top")
    )


def find_hot_keys(rows: DataFrame, value: Column) -> dict[object, float]:
    """Map hot keys to their share of rows, for at most max(100, 2 * shuffle partitions) keys."""
    min_share = min(HOT_KEY_MIN_SHARE, 0.5 / get_shuffle_partitions(rows.sparkSession))
    counters = min(math.ceil(10 / min_share), _MAX_SKETCH_COUNTERS)
    return {
        item: count / estimate.total
        for estimate in estimate_frequent_items(
            rows, value, counters // 10, counters
        ).collect()
        for item, count in estimate.top
        if count >= max(min_share * estimate.total, HOT_KEY_MIN_ROWS)
    }


class SaltedRows:
    """Rows prepared for a salted join, with each hot key spread across several salt values.

    Each salt gets at most a quarter of a partition's rows, so AQE has no skew left to split, which
    it cannot do when the join is adjacent to an aggregation. The salt is a hash of the row and its
    partition id. This distributes even large numbers of identical rows and, unlike a random salt,
    is deterministic across task retries.
    """

    def __init__(self, rows: DataFrame, key: JoinKey) -> None:
        self._rows = rows
        self._key = _get_key_columns(key)
        self._salts = None
        key_hash = xxhash64(*self._key)
        if not fits_broadcast(rows) and (shares := find_hot_keys(rows, key_hash)):
            self._salts = _salt_count(
                key_hash, shares, get_shuffle_partitions(rows.sparkSession)
            )
            row_salt = pmod(
                xxhash64(spark_partition_id(), *_get_hashable_columns(rows)),
                self._salts,
            )
            self._rows, self._key = rows.withColumn(_SALT_COLUMN, row_salt), [
                *self._key,
                _SALT_COLUMN,
            ]

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join with a lookup table, replicating its hot-key rows once per salt value."""
        if self._salts is not None:
            lookup = lookup.withColumn(
                _SALT_COLUMN, explode(sequence(lit(0), self._salts - 1))
            )
        return self._rows.join(lookup, self._key, how).drop(_SALT_COLUMN)

    @contextmanager
    def laid_out(self) -> Iterator[SaltedRows]:
        """Repartition, sort and persist the rows so joins in the block shuffle only the lookup.

        Lineage is preserved, so partitions can be recomputed if an executor is lost.
        """
        num_partitions = get_shuffle_partitions(self._rows.sparkSession)
        cached = copy(self)
        sorted_df = self._rows.repartition(
            num_partitions, *self._key
        ).sortWithinPartitions(*self._key)
        cached._rows = sorted_df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sorted_df.count()
            yield cached
        finally:
            sorted_df.unpersist()


def _salt_count(
    key_hash: Column, shares: dict[int, float], num_partitions: int
) -> Column:
    hashes_by_count = defaultdict(list)
    for hash_value, share in shares.items():
        hashes_by_count[
            2 ** max(math.ceil(math.log2(4 * share * num_partitions)), 1)
        ].append(hash_value)
    salt_counts = (
        when(key_hash.isin(hashes), count) for count, hashes in hashes_by_count.items()
    )
    return coalesce(*salt_counts, lit(1)).cast("long")


def _get_hashable_columns(rows: DataFrame) -> list[str]:
    return [name for name, data_type in rows.dtypes if "map<" not in data_type]


def _get_key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
