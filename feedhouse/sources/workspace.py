"""Work folders in the shared storage that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. That cuts their lineage, keeps them safe when
executors are lost, and tells Spark their true size, from which it chooses how to join them.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedhouse.sources.locations import Location, TemporaryFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# A function that materializes a DataFrame: :func:`materialize` or :meth:`ScratchSpace.keep`.
Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    uri = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not uri:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedhouse-"))
        uri = spark.sparkContext.getCheckpointDir()
    return Location(spark, uri)


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when the application exits."""
    folder = TemporaryFolder(get_checkpoint_folder(spark), label)
    folder.remove_at_exit()
    return folder.uri


def new_work_path(spark: SparkSession, name: str) -> str:
    """Return a path that does not exist yet, inside a new work folder."""
    return f"{create_work_folder(spark, name)}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows as Parquet files that are retained until the application exits."""
    spark = rows.sparkSession
    return _write_and_read(spark, rows, new_work_path(spark, "rows"))


class ScratchSpace:
    """Temporary storage for intermediate results, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = TemporaryFolder(get_checkpoint_folder(spark), "scratch")
        self._kept = 0

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize rows as Parquet files that are retained until the block exits."""
        self._kept += 1
        return _write_and_read(
            self._folder.spark, rows, f"{self._folder.uri}/{self._kept}"
        )

    def folder(self, label: str) -> str:
        """Create an empty folder that is deleted when the block exits."""
        return TemporaryFolder(self._folder, label).uri


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
