"""Run all streaming jobs that consume warehouse loads from a shared input directory."""

from pyspark.sql import SparkSession

from feedhouse import schemas
from feedhouse.streaming import layers, monitors
from feedhouse.streaming.runner import run_available_now


def update_live_tables(spark: SparkSession, input_dir: str, folder: str) -> None:
    """Incrementally update the live tables under ``folder`` from new Parquet files in ``input_dir``.

    Each job has its own checkpoint, so after a failure only unfinished jobs have data left to
    process. The input directory must be append-only.
    """
    reader = spark.readStream.schema(schemas.WAREHOUSE_EVENTS)
    events_df = reader.parquet(input_dir, recursiveFileLookup=True)
    facts = layers.live_facts_table(spark, f"{folder}/facts")
    keys = layers.dimension_keys_table(spark, f"{folder}/dimension_keys")
    writers = {
        "facts": layers.keep_facts_current(events_df, facts),
        "dimension_keys": layers.keep_dimension_keys_current(events_df, keys),
        "hourly_events": monitors.HOURLY_EVENTS.keep_current(
            events_df, f"{folder}/hourly_events"
        ),
        "repo_surges": monitors.REPO_SURGES.keep_current(
            events_df, f"{folder}/repo_surges"
        ),
    }
    for name, writer in writers.items():
        run_available_now(writer, f"{folder}/checkpoints/{name}")

    counters = monitors.load_counters_table(spark, f"{folder}/load_counters")
    with monitors.limit_state_partitions(spark):
        writer = monitors.keep_load_counters_current(events_df, counters)
        run_available_now(writer, f"{folder}/checkpoints/load_counters")
