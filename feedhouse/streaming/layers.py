"""Streaming versions of the layer jobs.

Each job returns a writer to which the caller adds a checkpoint and a trigger. No watermarks are
used, so late rows are never dropped, and state lives in the target table rather than the state
store. Batch processing is idempotent, which gives exactly-once results across restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit
from pyspark.sql.streaming import DataStreamWriter

from feedhouse import schemas
from feedhouse.functions.names import dimension_keys
from feedhouse.operators.contract import validate_lines
from feedhouse.operators.merge import upsert_best_versions
from feedhouse.operators.star import build_facts_from_source
from feedhouse.operators.versions import DeduplicationRule
from feedhouse.plans.arrivals import ChangesCallback, copies_table, merge_files
from feedhouse.plans.silver import refresh_silver
from feedhouse.sources import bronze
from feedhouse.sources.tables import Table
from feedhouse.streaming.runner import run_available_now

# Keep the most recently loaded version of each event; the other columns are only tiebreakers.
LATEST_LOAD = DeduplicationRule(
    "event_id",
    ("loaded_at", "created_at_ts", "event_type", "actor_login", "repo_name"),
    F.max,
)

_KEY_COLUMNS = ["dimension", "key_value"]


def split_by_contract(lines: DataFrame, path: str) -> DataStreamWriter:
    """Validate raw lines and append them to ``outcome=accepted`` or ``outcome=quarantined``.

    A single sink writes both partitions, so each line is parsed once and both commit together.
    """
    writer = validate_lines(lines).writeStream.format("parquet")
    return writer.partitionBy("outcome").option("path", path)


def keep_silver_current(
    lines: DataFrame, silver: Table, on_changes: ChangesCallback | None = None
) -> DataStreamWriter:
    """Validate, clean and merge each bronze micro-batch so that silver matches a full refresh."""
    return lines.writeStream.foreachBatch(
        lambda batch, _: merge_files(batch, silver, on_changes)
    )


def merge_new_files(
    bronze_path: str,
    silver: Table,
    checkpoint: str,
    on_changes: ChangesCallback | None = None,
    batch_bytes: int = 100 << 30,
) -> None:
    """Merge bronze files not yet recorded in the checkpoint into silver, then stop.

    A silver table built by other jobs has no source file lineage, so it is fully refreshed once.
    """
    if silver.exists() and not copies_table(silver).exists():
        refresh_silver(bronze_path, silver)
    lines = bronze.stream_records(
        silver.spark, bronze_path, maxBytesPerTrigger=batch_bytes
    )
    run_available_now(keep_silver_current(lines, silver, on_changes), checkpoint)


def live_facts_table(spark: SparkSession, path: str) -> Table:
    """Return a fact table that records the load timestamp of each event's current version."""
    schema = schemas.columns(schemas.FACTS, loaded_at=schemas.TIMESTAMP_NTZ)
    return Table(spark, path, schema, "event_day", "event_id")


def keep_facts_current(source: DataFrame, facts: Table) -> DataStreamWriter:
    """Upsert each micro-batch of warehouse rows, keeping the latest version of every event."""
    rows = build_facts_from_source(source.filter(col("id").isNotNull()), "loaded_at")
    return rows.writeStream.foreachBatch(
        lambda batch, _: upsert_best_versions(facts, batch, LATEST_LOAD)
    )


def dimension_keys_table(spark: SparkSession, path: str) -> Table:
    """Return the table that tracks when each actor and repo key was first and last seen.

    The ``folded`` partition is compacted to one row per key, while ``recent`` has one row per key
    and batch. Read it with :func:`read_current_keys`.
    """
    schema = schemas.columns(
        dimension=schemas.TEXT,
        key_value=schemas.TEXT,
        is_new=schemas.BOOLEAN,
        first_seen=schemas.TIMESTAMP_NTZ,
        last_seen=schemas.TIMESTAMP_NTZ,
        part=schemas.TEXT,
    )
    return Table(spark, path, schema, "part")


def read_current_keys(keys: Table) -> DataFrame:
    """Return one row per dimension key with ``is_new``, ``first_seen`` and ``last_seen``."""
    return _aggregate_keys(keys.read())


def build_initial_keys(actors: DataFrame, repos: DataFrame) -> DataFrame:
    """Build seed rows for :func:`dimension_keys_table` from existing keys, with null timestamps."""
    null_timestamp = lit(None).cast(schemas.TIMESTAMP_NTZ)
    return (
        actors.select(lit("actor"), "actor_login")
        .union(repos.select(lit("repo"), "repo_name"))
        .toDF(*_KEY_COLUMNS)
        .dropna()
        .distinct()
        .withColumns(
            {
                "is_new": lit(False),
                "first_seen": null_timestamp,
                "last_seen": null_timestamp,
            }
        )
        .withColumn("part", lit("folded"))
    )


def keep_dimension_keys_current(source: DataFrame, keys: Table) -> DataStreamWriter:
    """Add each micro-batch's new keys and extend the first/last seen range of existing keys.

    Active keys are scattered across the table, so each batch only appends its own. The table is
    compacted once it doubles in size, for an amortized cost of at most twice the batch size.
    """
    key_occurrences = source.select(
        dimension_keys(col("actor_login"), col("repo_name")),
        lit(True).alias("is_new"),
        col("created_at_ts").alias("first_seen"),
        col("created_at_ts").alias("last_seen"),
    ).filter(col("key_value").isNotNull())

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        keys.revise(
            _aggregate_keys(batch).withColumn("part", lit("recent")), rebalance=False
        )
        stored = keys.read()
        compacted, recent = (
            stored.filter(keys.in_partitions([part])) for part in ("folded", "recent")
        )
        if recent.count() > compacted.count():
            keys.overwrite(
                _aggregate_keys(stored).withColumn("part", lit("folded")),
                rebalance=False,
            )

    return key_occurrences.writeStream.foreachBatch(merge_batch)


def _aggregate_keys(key_occurrences: DataFrame) -> DataFrame:
    return key_occurrences.groupBy(*_KEY_COLUMNS).agg(
        bool_and("is_new").alias("is_new"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
