"""Exact distinct counts over sliding time windows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    explode,
    getbit,
    lit,
    posexplode,
    sequence,
    shiftright,
)

from feedhouse.functions.times import time_bucket_index, time_bucket_start

_WINDOWS_PER_BLOCK = 12
# During the shift, a bitmask needs one bit per window in the block plus two per overlap.
_MAX_OVERLAPS = (63 - _WINDOWS_PER_BLOCK) // 2


@dataclass(frozen=True)
class SlidingWindows:
    """End-exclusive sliding windows of duration ``length`` that start every ``slide``.

    Spark's built-in ``window`` duplicates a row for every window containing it, and a distinct
    count then shuffles all duplicates twice. This class groups consecutive windows into blocks and
    tracks membership in a bitmask, so roughly one row is shuffled per distinct value and block.
    """

    length: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if (
            self.length % self.slide
            or not 1 <= self.length // self.slide <= _MAX_OVERLAPS
        ):
            raise ValueError(f"The length must be 1 to {_MAX_OVERLAPS} whole slides")

    def mark(self, df: DataFrame, time_col: str) -> DataFrame:
        """Explode rows by ``block``, replacing ``time_col`` with the window bitmask ``marks``."""
        overlaps = self.length // self.slide
        last_window = time_bucket_index(col(time_col), self.slide)
        blocks = sequence(
            _block_index(last_window - (overlaps - 1)), _block_index(last_window)
        )
        last_bit = (last_window - col("block") * _WINDOWS_PER_BLOCK).cast("int")
        shifted_mask = call_function(
            "shiftleft", lit(2**overlaps - 1).cast("long"), last_bit
        )
        return (
            df.withColumn("block", explode(blocks))
            .withColumn("marks", shiftright(shifted_mask, overlaps - 1))
            .drop(time_col)
        )

    def count(
        self,
        bitmask_df: DataFrame,
        group_cols: Sequence[str],
        distinct_col: str,
        at_least: int = 1,
    ) -> DataFrame:
        """Count distinct values as ``members`` per group and ``window_start``, keeping counts >= ``at_least``."""
        window_counts = [
            F.sum(getbit("marks", lit(bit))) for bit in range(_WINDOWS_PER_BLOCK)
        ]
        window_start = self.start_of(col("block")) + col("bit") * lit(self.slide)
        return (
            bitmask_df.groupBy(*group_cols, "block", distinct_col)
            .agg(bit_or("marks").alias("marks"))
            .groupBy(*group_cols, "block")
            .agg(F.count("*").alias("in_block"), array(*window_counts).alias("totals"))
            .filter(col("in_block") >= at_least)
            .select(*group_cols, "block", posexplode("totals").alias("bit", "members"))
            .filter(col("members") >= at_least)
            .select(*group_cols, window_start.alias("window_start"), "members")
        )

    def start_of(self, block: Column) -> Column:
        """Return the start time of the block's first window."""
        return time_bucket_start(block, _WINDOWS_PER_BLOCK * self.slide)


def _block_index(window_index: Column) -> Column:
    return call_function("div", window_index, lit(_WINDOWS_PER_BLOCK))
