"""Load the Parquet input tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from feedhouse import schemas

INPUT_SCHEMAS = {
    "archive_fetches": schemas.FETCHES,
    "archive_lines": schemas.RAW_LINES,
    "bronze_events": schemas.BRONZE_EVENTS,
    "warehouse_events": schemas.WAREHOUSE_EVENTS,
    "stored_staging": schemas.STAGING,
    "stored_facts": schemas.FACTS,
    "stored_actors": schemas.ACTORS,
    "stored_repos": schemas.REPOS,
    "account_labels": schemas.ACCOUNT_LABELS,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    schema = INPUT_SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .parquet(f"{data_dir}/{name}.parquet")
        .select(*schema.names)
    )


def load_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [load(spark, data_dir, name) for name in names]
