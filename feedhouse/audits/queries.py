"""Named queries that run the audits on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feedhouse.audits import archives, lateness, records, warehouse
from feedhouse.operators.contract import validate_fetches
from feedhouse.sources.inputs import load, load_all


def archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of hours for which no valid archive was received."""
    fetches, lines = load_all(spark, data_dir, "archive_fetches", "archive_lines")
    return archives.find_coverage_gaps(validate_fetches(fetches, lines))


def archive_replacement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the event ids kept, added and dropped when an hourly archive is replaced."""
    fetches, lines = load_all(spark, data_dir, "archive_fetches", "archive_lines")
    return archives.diff_replaced_files(fetches, lines)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and JSON types observed in the raw feed, and when each was seen."""
    return archives.build_key_inventory(
        *load_all(spark, data_dir, "archive_fetches", "archive_lines")
    )


def silver_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by bronze-to-silver cleaning outcome for each archive hour."""
    return records.build_cleaning_funnel(load(spark, data_dir, "bronze_events"))


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event ids and flag those with conflicting records."""
    return records.find_duplicate_ids(load(spark, data_dir, "bronze_events"))


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension name keys shared by multiple spellings, accounts or repositories."""
    return records.find_name_collisions(load(spark, data_dir, "bronze_events"))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag drops and spikes in hourly bronze volume relative to the previous week."""
    return records.detect_volume_anomalies(load(spark, data_dir, "bronze_events"))


def late_events_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving events that miss the one-hour lookback and never reach gold."""
    return lateness.find_missed_events(load(spark, data_dir, "warehouse_events"))


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the miss rate of each candidate lookback to help size the window."""
    return lateness.compute_lookback_miss_rates(
        load(spark, data_dir, "warehouse_events")
    )


def approx_load_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail lag between event time and load time."""
    return lateness.estimate_lag_quantiles(load(spark, data_dir, "warehouse_events"))


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and skew of each warehouse source column."""
    return warehouse.profile_columns(load(spark, data_dir, "warehouse_events"))


def source_staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are missing, extra or different in staging compared with the source."""
    return warehouse.reconcile(
        *load_all(spark, data_dir, "warehouse_events", "stored_staging")
    )


def fact_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity and internal consistency of stored facts, per day."""
    table_names = ("stored_facts", "stored_staging", "stored_actors", "stored_repos")
    return warehouse.check_fact_integrity(*load_all(spark, data_dir, *table_names))
