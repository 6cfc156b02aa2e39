"""Helpers to parallelize expensive column expressions and avoid re-evaluating them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

# Spark assigns a scan task at least this many compressed bytes; a parse task needs far fewer.
_SCAN_TASK_BYTES = 4 << 20
_PARSE_TASK_BYTES = 200 << 10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and ignores filter selectivity."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame, num_batches: int = 1) -> DataFrame:
    """Repartition a small input, such as a single hourly file, to increase parallelism.

    ``num_batches`` is the number of batches the input will be processed in. An input that already
    uses at least half of the cores is never shuffled.
    """
    if df.isStreaming:
        return df
    batch_bytes = estimate_size_bytes(df) // num_batches
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(cores, batch_bytes // _PARSE_TASK_BYTES)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and 2 * batch_bytes < cores * _SCAN_TASK_BYTES
        else df
    )


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, ensuring each is evaluated only once per row.

    Spark pushes a filter on a derived column below the projection and re-evaluates the expression
    for every reference, which multiplies the cost of parsing. Passing the computed columns through
    a single-row generator blocks this predicate pushdown.
    """
    computed_df = df.withColumns(columns)
    passthrough_cols = [name for name in computed_df.columns if name not in columns]
    return computed_df.select(
        *passthrough_cols, inline(array(struct(*columns)))
    ).select(computed_df.columns)
