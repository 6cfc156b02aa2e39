"""Table definitions and storage paths for the lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from feedhouse import schemas
from feedhouse.sources.tables import Table


def silver_table(spark: SparkSession, path: str) -> Table:
    """Return the silver table of cleaned events, with one row per id."""
    return Table(spark, path, schemas.SILVER, "event_date", "id")


def source_table(spark: SparkSession, path: str) -> Table:
    """Return the warehouse source table: a copy of the events with a load timestamp per row."""
    schema = schemas.columns(schemas.WAREHOUSE_EVENTS, event_date=schemas.DATE)
    return Table(spark, path, schema, "event_date", "id")


class Warehouse:
    """The staging and gold tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        root = root.rstrip("/")
        self.spark = spark
        layout = {"partition_by": "event_day", "sort_by": "event_id"}
        self.staging = Table(spark, f"{root}/staging/events", schemas.STAGING, **layout)
        self.merged_loads = Table(
            spark, f"{root}/staging/merged_loads", schemas.MERGED_LOADS
        )
        self.actors = Table(spark, f"{root}/gold/dim_actors", schemas.ACTORS)
        self.repos = Table(spark, f"{root}/gold/dim_repos", schemas.REPOS)
        self.event_types = Table(
            spark, f"{root}/gold/dim_event_types", schemas.EVENT_TYPES
        )
        self.facts = Table(spark, f"{root}/gold/fact_events", schemas.FACTS, **layout)

    def tables(self) -> dict[str, Table]:
        """Return the tables, keyed by the names used in tests and reports."""
        return {
            "staging": self.staging,
            "dim_actors": self.actors,
            "dim_repos": self.repos,
            "dim_event_types": self.event_types,
            "fact": self.facts,
        }

    def relations(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each table, keyed by table name."""
        return {name: table.read() for name, table in self.tables().items()}

    def create_views(self) -> None:
        """Register each table's current contents as a temporary view of the same name."""
        for name, df in self.relations().items():
            df.createOrReplaceTempView(name)


class Lakehouse:
    """All lakehouse layers under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        root = root.rstrip("/")
        self.spark = spark
        self.bronze_path = f"{root}/bronze"
        self.silver = silver_table(spark, f"{root}/silver")
        self.checkpoint = f"{root}/silver.checkpoint"
        self.warehouse = Warehouse(spark, root)
