"""Helpers for configuring a Spark session and running steps concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_THREADS = 16

# Performance tuning only: job results do not depend on these settings.
_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rebalanced writes produce one file per partition of this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Use a shuffled hash join instead of a sort-merge join when partitions are smaller than this.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # A run repeats the same few hundred plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def session_builder(app_name: str = "feedhouse") -> SparkSession.Builder:
    """Return a session builder tuned for the jobs. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=_SPARK_CONF)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    original_value = spark.conf.get(key)
    if original_value == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, wait for all of them and raise the first failure."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
