"""Tests for checkpoint folders, scratch space and Spark session helpers."""

from types import SimpleNamespace

import pytest

from feedhouse.session import run_concurrently, setting
from feedhouse.sources.locations import Location
from feedhouse.sources.workspace import ScratchSpace, materialize, get_checkpoint_folder
from tests.samples import Stop


def test_materialize_writes_to_checkpoint_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_folder = get_checkpoint_folder(spark).uri.removeprefix("file:")
    assert files and all(f"{checkpoint_folder}/" in file for file in files)


def test_cluster_requires_configured_checkpoint_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_space_is_cleaned_up_after_failure(spark):
    with pytest.raises(Stop), ScratchSpace(spark) as scratch:
        file = Location(spark, scratch.keep(spark.range(3)).inputFiles()[0])
        assert file.exists()
        raise Stop
    assert not file.exists()


def test_spark_config_is_restored_after_failure(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with pytest.raises(Stop), setting(spark, key, "77"):
        assert spark.conf.get(key) == "77"
        raise Stop
    assert spark.conf.get(key) == original_value


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []

    def fail():
        raise Stop

    with pytest.raises(Stop):
        run_concurrently(spark, fail, lambda: counts.append(spark.range(3).count()))
    assert counts == [3]
