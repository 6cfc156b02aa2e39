"""Run streaming jobs with the available-now trigger and replay tables as streams."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, when
from pyspark.sql.streaming import DataStreamWriter

from feedhouse.functions.evaluation import repartition_if_small
from feedhouse.sources.locations import Location
from feedhouse.sources.workspace import ScratchSpace


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process the files that arrived since the job last ran with this checkpoint, then stop."""
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()


def replay(
    df: DataFrame,
    arrival_col: str,
    job: Callable[[str], DataStreamWriter],
    num_batches: int = 3,
    **write_options: str,
) -> None:
    """Replay a DataFrame through ``job``, which is passed the input directory to stream from.

    Rows are split into batches of roughly equal size, ordered by ``arrival_col``. After each
    batch, the job starts from its checkpoint, processes the new files and stops.
    """
    spark = df.sparkSession
    batch_expr = _batch_number(df, arrival_col, num_batches)
    batched_df = repartition_if_small(df, num_batches).withColumn(
        "delivery", batch_expr
    )
    with ScratchSpace(spark) as scratch:
        staging_dir, input_dir, checkpoint = map(
            scratch.folder, ("waiting", "inbox", "checkpoint")
        )
        batched_df.write.save(
            staging_dir, mode="append", partitionBy="delivery", **write_options
        )
        writer = job(input_dir)
        for batch_number in range(num_batches):
            batch_dir = Location(spark, f"{staging_dir}/delivery={batch_number}")
            if batch_dir.exists():
                batch_dir.move_into(Location(spark, input_dir))
            run_available_now(writer, checkpoint)


def _batch_number(df: DataFrame, arrival_col: str, num_batches: int) -> Column:
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = df.select(
        percentile_approx(arrival_col, percentiles, 100).cast("array<string>")
    ).first()[0]
    batch_expr = lit(0)
    for batch_number, bound in zip(range(1, num_batches), upper_bounds or []):
        exceeds_bound = col(arrival_col) > lit(bound).cast(
            df.schema[arrival_col].dataType
        )
        batch_expr = when(exceeds_bound, batch_number).otherwise(batch_expr)
    return batch_expr
