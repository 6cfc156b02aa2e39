"""Run the streaming jobs against the tables in a data directory.

Each function replays its source table into an input directory in three batches. After each batch,
the job starts from its checkpoint, processes the new files and stops.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import DataStreamWriter

from feedhouse import schemas
from feedhouse.plans.lakehouse import silver_table
from feedhouse.sources import bronze
from feedhouse.sources.inputs import load, load_all
from feedhouse.sources.workspace import create_work_folder, new_work_path
from feedhouse.streaming import layers, monitors
from feedhouse.streaming.runner import replay


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream gzipped JSON Lines files into the silver table and return its rows."""
    silver = silver_table(spark, new_work_path(spark, "silver"))

    def build_writer(input_dir: str) -> DataStreamWriter:
        return layers.keep_silver_current(
            bronze.stream_records(spark, input_dir), silver
        )

    bronze_df = load(spark, data_dir, "bronze_events")
    replay(bronze_df, "archive_hour", build_writer, format="json", compression="gzip")
    return silver.recovered_rows()


def stream_contract_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw lines against the data contract and count accepted and quarantined per fetch."""
    path = new_work_path(spark, "checked_lines")
    lines_df = load(spark, data_dir, "archive_lines")
    _replay_as_parquet(
        lines_df, "fetch_id", partial(layers.split_by_contract, path=path)
    )
    count_exprs = [
        count_if(col("outcome") == outcome).alias(f"{outcome}_lines")
        for outcome in ("accepted", "quarantined")
    ]
    return (
        spark.read.schema(schemas.CHECKED_LINES)
        .parquet(path)
        .groupBy("fetch_id")
        .agg(*count_exprs)
    )


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert warehouse loads into the fact table, keeping the latest version of each event."""
    facts = layers.live_facts_table(spark, new_work_path(spark, "facts"))
    _replay_loads(spark, data_dir, partial(layers.keep_facts_current, facts=facts))
    return facts.recovered_rows()


def stream_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new keys from warehouse loads to the existing actor and repository dimensions."""
    keys = layers.dimension_keys_table(spark, new_work_path(spark, "dimension_keys"))
    keys.overwrite(
        layers.build_initial_keys(
            *load_all(spark, data_dir, "stored_actors", "stored_repos")
        )
    )
    _replay_loads(
        spark, data_dir, partial(layers.keep_dimension_keys_current, keys=keys)
    )
    return layers.read_current_keys(keys)


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count distinct events per hour and type."""
    counts_df = _run_counter(spark, data_dir, monitors.HOURLY_EVENTS)
    column_mapping = {
        "window_start": "event_hour",
        "type": "event_type",
        "members": "events",
    }
    return counts_df.select(*column_mapping).withColumnsRenamed(column_mapping)


def stream_repo_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which a repository has several active actors."""
    surges_df = _run_counter(spark, data_dir, monitors.REPO_SURGES)
    return surges_df.select("repo_name", "window_start", col("members").alias("actors"))


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track data quality and lateness metrics for each hourly load as its rows stream in."""
    counters = monitors.load_counters_table(
        spark, new_work_path(spark, "load_counters")
    )
    job = partial(monitors.keep_load_counters_current, counters=counters)
    with monitors.limit_state_partitions(spark):
        _replay_loads(spark, data_dir, job)
    return counters.recovered_rows()


def _run_counter(
    spark: SparkSession, data_dir: str, counter: monitors.DistinctCounter
) -> DataFrame:
    folder = create_work_folder(spark, "counter")
    _replay_loads(spark, data_dir, partial(counter.keep_current, folder=folder))
    return counter.current(spark, folder)


def _replay_loads(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    _replay_as_parquet(load(spark, data_dir, "warehouse_events"), "loaded_at", job)


def _replay_as_parquet(
    df: DataFrame, arrival_col: str, job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    reader = df.sparkSession.readStream.schema(df.schema).option(
        "recursiveFileLookup", True
    )
    replay(
        df,
        arrival_col,
        lambda input_dir: job(reader.parquet(input_dir)),
        format="parquet",
    )
