"""Shared pytest fixtures, including the Spark session and test data directories."""

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from feedhouse.session import session_builder, setting
from feedhouse.sources.workspace import CHECKPOINT_DIR_CONF
from tests.odd_tables import EdgeCaseRowGenerator, write_input_tables
from tests.samples import list_data_files

pytest.register_assert_rewrite("tests.comparison")

MOST_LOSSES = 30


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("feedhouse-tests")
        .master("local[4,2]")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_CONF, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def large_data_dir():
    """Return the path of a dataset large enough to evaluate estimates and models."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_data_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("odd"), EdgeCaseRowGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty_data_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a function that runs a query on a data directory containing only the given rows."""

    def run_query(query, **rows_by_table):
        return Counter(
            map(
                tuple,
                query(spark, write_input_tables(tmp_path, rows_by_table)).collect(),
            )
        )

    return run_query


@pytest.fixture
def written_rows(spark, monkeypatch):
    """Record the path and row count of every Parquet write during a test."""
    writes = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path, *args, **kwargs):
        existing_files = list_data_files(path)
        original_write(writer, path, *args, **kwargs)
        new_file_metadata = map(
            pq.read_metadata, list_data_files(path) - existing_files
        )
        writes.append((path, sum(metadata.num_rows for metadata in new_file_metadata)))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return writes


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins to exercise the large-table code paths."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("without_broadcast")


@pytest.fixture
def losing_shuffle_files(spark):
    """Simulate executor loss by repeatedly unregistering shuffle outputs."""
    spark_env = spark.sparkContext._jsc.sc().env()
    finished = Event()

    def drop_shuffle_outputs():
        for _ in range(MOST_LOSSES):
            if not finished.wait(0.3):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        yield
        finished.set()
    future.result()
