"""Read downloaded hourly archives as the two input tables of the landing job."""

import logging
from collections.abc import Collection, Iterator
from datetime import datetime
from functools import reduce
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    when,
    xxhash64,
)

from feedhouse.functions.times import HOUR, timestamp_literal, to_utc_ntz
from feedhouse.operators.contract import HTTP_OK
from feedhouse.operators.joins import lookup_join
from feedhouse.sources.workspace import materialize

log = logging.getLogger(__name__)

# Archive names end in the date and an optionally zero-padded hour: 2024-06-22-12.json.gz.
_ARCHIVE_NAME_PATTERN = r"(\d{4}-\d\d-\d\d)-([01]?\d|2[0-3])\.json\.gz$"
_ARCHIVE_READ_OPTIONS = {"pathGlobFilter": "*.json.gz", "recursiveFileLookup": True}
_FILES_PER_READ = 2000


def read_downloads(
    spark: SparkSession,
    folder: str,
    known_fetches: DataFrame | None = None,
    hours: Collection[datetime] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the fetches and numbered lines of the ``.json.gz`` files under a folder or glob pattern.

    Each file is one fetch, timestamped with its modification time, so downloading a file again
    creates a new fetch. Files in ``known_fetches`` or outside ``hours`` are not opened. A file that
    cannot be fully read, or whose name has no valid hour, has no lines and a null status, and its
    ``failure`` is set to ``unreadable_file`` or ``misnamed_file``.
    """
    fetches = _list_fetches(spark, folder)
    if hours is not None:
        fetches = fetches.filter(
            col("archive_hour").isin([timestamp_literal(hour) for hour in hours])
        )
    if known_fetches is not None:
        fetches = fetches.join(known_fetches, "fetch_id", "left_anti")
    fetches = materialize(fetches)

    reader = _LineReader(spark, folder)
    for fetch_ids in _batch_fetch_ids(fetches.filter(col("archive_hour").isNotNull())):
        reader.read(fetch_ids)
    failure = when(col("archive_hour").isNull(), "misnamed_file").when(
        col("fetch_id").isin(reader.unreadable), "unreadable_file"
    )
    # Exclude files modified or deleted since the first listing, which would otherwise look empty.
    fetches = fetches.join(
        _list_fetches(spark, folder), "fetch_id", "left_semi"
    ).withColumns({"http_status": when(failure.isNull(), HTTP_OK), "failure": failure})
    for failed_fetch in fetches.filter(col("failure").isNotNull()).toLocalIterator():
        log.warning("%s: %s", failed_fetch.failure, failed_fetch.path)
    return fetches.drop("path"), reader.lines()


def _list_fetches(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.load(folder, "binaryFile", **_ARCHIVE_READ_OPTIONS)
    day = regexp_extract("path", _ARCHIVE_NAME_PATTERN, 1).try_cast("timestamp_ntz")
    hour = regexp_extract("path", _ARCHIVE_NAME_PATTERN, 2).try_cast("int")
    return files.select(
        _fetch_id(),
        (day + hour * lit(HOUR)).alias("archive_hour"),
        to_utc_ntz(col("modificationTime")).alias("fetched_at"),
        "path",
    )


def _batch_fetch_ids(fetches: DataFrame) -> Iterator[list[int]]:
    ids = (row.fetch_id for row in fetches.select("fetch_id").toLocalIterator())
    return iter(lambda: list(islice(ids, _FILES_PER_READ)), [])


class _LineReader:
    """Reads files in all-or-nothing batches, bisecting failed batches to isolate unreadable files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        reader = spark.read.option("ignoreCorruptFiles", False)
        self._text = reader.text(folder, lineSep="\n", **_ARCHIVE_READ_OPTIONS)
        self._parts = [self._positioned([]).limit(0)]
        self.unreadable: list[int] = []

    def read(self, fetch_ids: list[int]) -> None:
        """Materialize the lines of the given fetches, recording any that are unreadable."""
        try:
            self._parts.append(materialize(self._positioned(fetch_ids)))
        except (Py4JJavaError, PySparkException) as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
            if len(fetch_ids) == 1:
                self.unreadable += fetch_ids
            else:
                self.read(fetch_ids[0::2])
                self.read(fetch_ids[1::2])

    def lines(self) -> DataFrame:
        """Return all lines read so far, with per-file line numbers."""
        lines = reduce(DataFrame.union, self._parts)
        start_positions = materialize(
            lines.groupBy("fetch_id").agg(F.min("position").alias("start"))
        )
        return lookup_join(lines, start_positions, "fetch_id").select(
            "fetch_id",
            (col("position") - col("start") + 1).alias("line_no"),
            col("value").alias("raw_line"),
        )

    def _positioned(self, fetch_ids: list[int]) -> DataFrame:
        # Each gzip file is read sequentially by a single task, so its lines get consecutive ids.
        return self._text.filter(_fetch_id().isin(fetch_ids)).select(
            _fetch_id(), monotonically_increasing_id().alias("position"), "value"
        )


def _fetch_id() -> Column:
    return xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
        "fetch_id"
    )
