"""Replicate rows with arbitrarily large repeat counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

_COPIES_PER_PAGE = 10_000


def repeat_rows(df: DataFrame, count_col: str, number: str = "copy_no") -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in the ``number`` column.

    Copies are generated in pages that are distributed across the cluster to avoid task skew.
    """
    page_start = col(number)
    num_copies = col(count_col)
    page_starts = sequence(lit(1), num_copies, lit(_COPIES_PER_PAGE))
    copy_numbers = sequence(
        page_start, least(num_copies, page_start + _COPIES_PER_PAGE - 1)
    )
    return (
        df.filter(num_copies > 0)
        .withColumn(number, explode(page_starts))
        .repartition(*df.columns, number)
        .withColumn(number, explode(copy_numbers))
    )
