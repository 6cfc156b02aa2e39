"""The bronze layer: gzip JSON-lines files in ``year=/month=/day=`` folders without zero padding."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, extract, from_json, lit, struct, to_json

from feedhouse import schemas
from feedhouse.functions.evaluation import compute_once
from feedhouse.functions.strict_json import is_blank
from feedhouse.sources.locations import Location
from feedhouse.sources.tables import gathered_by_folder

_DAY_PARTITION_COLUMNS = {"year": schemas.INT, "month": schemas.INT, "day": schemas.INT}
_STRICT_QUOTES = {"allowSingleQuotes": "false"}
_JSON_OPTIONS = {"lineSep": "\n", **_STRICT_QUOTES}


def replace_hours(lines: DataFrame, bronze_path: str) -> None:
    """Write (``archive_hour``, ``raw_line``) rows, overwriting only the hours present in the input.

    Each hour is written to an ``hour=`` partition under its day partition.
    """
    _write_lines(lines, bronze_path, [*_DAY_PARTITION_COLUMNS, "hour"], "overwrite")


def append_records(events: DataFrame, bronze_path: str) -> None:
    """Append parsed events as JSON lines, partitioned by the day of their ``archive_hour``.

    This is the bulk path for backfilling bronze. It creates no hour partitions, so
    :func:`replace_hours` does not overwrite its output.
    """
    record = struct(*events.drop("archive_hour").columns)
    lines = events.select("archive_hour", to_json(record).alias("raw_line"))
    _write_lines(lines, bronze_path, [*_DAY_PARTITION_COLUMNS], "append")


def read_lines(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read each ``raw_line`` with its ``year``, ``month``, ``day`` and ``hour`` (null if missing)."""
    lines = spark.read.text(bronze_path, lineSep="\n").withColumnRenamed(
        "value", "raw_line"
    )
    missing_columns = [
        name for name in (*_DAY_PARTITION_COLUMNS, "hour") if name not in lines.columns
    ]
    return lines.withColumns({name: lit(None).cast("int") for name in missing_columns})


def read_records(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read all bronze records from both day partitions and nested hour partitions.

    Only the fields in the schema are read, so payloads are never materialized. A line that is not a
    JSON object yields a row of nulls, which fails the bronze quality gate.
    """
    reader = spark.read.schema(schemas.BRONZE_RECORD).options(**_JSON_OPTIONS)
    return _prevent_filter_pushdown(reader.json(bronze_path, recursiveFileLookup=True))


def read_days(
    spark: SparkSession, bronze_path: str, first_day: date, last_day: date = date.max
) -> DataFrame:
    """Read the records in an inclusive date range, with ``year``, ``month`` and ``day`` columns.

    Partitions outside the range are pruned before their files are listed.
    """
    bounds = [(day.year, day.month, day.day) for day in (first_day, last_day)]
    paths = list(_list_day_partitions(Location(spark, bronze_path), *bounds))
    reader = spark.read.schema(
        schemas.columns(schemas.BRONZE_RECORD, **_DAY_PARTITION_COLUMNS)
    )
    return _prevent_filter_pushdown(
        reader.options(basePath=bronze_path, **_JSON_OPTIONS).json(paths)
    )


def stream_records(
    spark: SparkSession, bronze_path: str, **options: str | int
) -> DataFrame:
    """Read a bronze folder as a stream of records, each with its source ``file``.

    A line flagged ``is_blank`` has no record, but signals that its hour was overwritten with an
    empty file. A file that is replaced before it is read yields no lines.
    """
    reader = spark.readStream.options(
        ignoreMissingFiles=True, recursiveFileLookup=True, **options
    )
    lines = reader.text(bronze_path, lineSep="\n").withColumn(
        "file", col("_metadata.file_path")
    )
    parsed = compute_once(
        lines, record=from_json("value", schemas.BRONZE_RECORD, _STRICT_QUOTES)
    )
    return parsed.select("record.*", "file", is_blank(col("value")).alias("is_blank"))


def _prevent_filter_pushdown(records: DataFrame) -> DataFrame:
    """Block filter pushdown to the JSON reader, which would filter on a duplicate key's first value."""
    return compute_once(
        records, **{name: col(name) for name in schemas.BRONZE_RECORD.names}
    )


def _list_day_partitions(
    folder: Location,
    start: tuple[int, ...],
    end: tuple[int, ...],
    parent_values: tuple[int, ...] = (),
) -> Iterator[str]:
    """Recursively yield the existing partition paths within inclusive (year, month, day) bounds."""
    if len(parent_values) == len(_DAY_PARTITION_COLUMNS):
        yield folder.uri
        return
    for child in folder.children():
        value = child.name.partition("=")[2]
        if value.isdigit():
            partition_values = (*parent_values, int(value))
            if start[: len(partition_values)] <= partition_values <= end:
                yield from _list_day_partitions(child, start, end, partition_values)


def _write_lines(
    lines: DataFrame, bronze_path: str, partition_by: list[str], mode: str
) -> None:
    partition_exprs = [
        extract(lit(name), col("archive_hour")).alias(name) for name in partition_by
    ]
    options = {"partitionOverwriteMode": "dynamic"} if mode == "overwrite" else {}
    # Gzip files are not splittable, so a large hour must be written as multiple files.
    with gathered_by_folder(
        lines.select("raw_line", *partition_exprs), *partition_by
    ) as rebalanced:
        rebalanced.write.save(
            bronze_path, "text", mode, partition_by, compression="gzip", **options
        )
