"""Select the most frequent keys of a count table so tasks can look them up without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, floor, lit, log2

from feedhouse.operators.joins import fits_broadcast


def most_frequent(df: DataFrame, count_col: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the highest ``count_col``, taking whole histogram bins.

    With eight bins per power of two, the histogram has at most 504 rows and ``df`` needs no sort.
    """
    count_bin = floor(8 * log2(count_col))
    min_bin, total_rows = None, 0
    for bin_id, size in sorted(df.groupBy(count_bin).count().collect(), reverse=True):
        total_rows += size
        if total_rows > max_rows:
            break
        min_bin = bin_id
    return df.filter(count_bin >= lit(min_bin))


def skew_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, count_col: str, max_rows: int
) -> DataFrame:
    """Inner join to a lookup table, broadcasting hot keys so only rows with rare keys are shuffled.

    ``lookup_df`` must have one row per key, with ``count_col`` bounding that key's rows in ``df``.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_key)
    hot_df = most_frequent(lookup_df, count_col, max_rows)
    rare_df = df.join(broadcast(hot_df.select(join_key)), join_key, "left_anti")
    return df.join(broadcast(hot_df), join_key).unionByName(
        rare_df.join(lookup_df, join_key)
    )
