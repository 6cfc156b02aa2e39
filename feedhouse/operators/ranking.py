"""Rank rows within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, struct, when, xxhash64

_NUM_SHARDS = 256


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group in the given order, numbered from 1 in ``place``.

    Spark applies the limit within each task before the shuffle, so each task emits at most ``n``
    rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    sort_key = struct((-col(count_col)).alias("rank"), col(value_col))
    return F.min(when(col(value_col).isNotNull(), sort_key))[value_col]


def rank_by_count(
    df: DataFrame, group_col: str, count_col: str, name_col: str
) -> DataFrame:
    """Add a 1-based ``rank`` per group by descending count, breaking ties deterministically.

    No task sorts a whole group. Rows with equal counts are hashed into shards by name and numbered
    within each shard, then offset by the cumulative size of the preceding shards.
    """
    shard_cols = [group_col, count_col, "shard"]
    sharded_df = df.withColumn("shard", pmod(xxhash64(name_col), lit(_NUM_SHARDS)))
    offset_window = Window.partitionBy(group_col).orderBy(desc(count_col), "shard")
    preceding_count = F.sum(count("*")).over(offset_window) - count("*")
    offsets = sharded_df.groupBy(*shard_cols).agg(preceding_count.alias("offset"))
    rank = col("offset") + F.row_number().over(
        Window.partitionBy(*shard_cols).orderBy(name_col)
    )
    return sharded_df.join(offsets, shard_cols).select(*df.columns, rank.alias("rank"))
