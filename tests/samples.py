"""Builders for small test inputs. All accounts, repositories and events are synthetic."""

import gzip
import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedhouse import schemas


class Stop(Exception):
    """Raised to simulate a failure partway through a run."""


def at(text: str | None) -> datetime | None:
    """Parse a day and time such as ``"22 12:30"`` into a timestamp in June 2024."""
    return text and datetime.fromisoformat(f"2024-06-{text}")


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_bronze_record(
    id, created_at="2024-06-22T12:00:00Z", login="ann", repo="ann/app", type="PushEvent"
):
    """Build a row matching the bronze record schema."""
    return (id, type, {"id": 1, "login": login}, {"id": 2, "name": repo}, created_at)


def records(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_dataframe(spark, schemas.BRONZE_RECORD, rows)


def make_archive_line(*args, **kwargs) -> str:
    """Serialize a :func:`make_bronze_record` row as a JSON archive line."""
    return json.dumps(
        dict(zip(schemas.BRONZE_RECORD.names, make_bronze_record(*args, **kwargs)))
    )


def make_landed_record(
    *args, hour="22 12:00", repo_id=2, payload=None, **kwargs
) -> tuple:
    """Extend a :func:`make_bronze_record` row with its payload and archive hour."""
    event_id, event_type, actor, repo, created_at = make_bronze_record(*args, **kwargs)
    payload_json = payload and json.dumps(payload)
    return (
        event_id,
        event_type,
        actor,
        {**repo, "id": repo_id},
        created_at,
        None,
        payload_json,
        at(hour),
    )


def make_archive_tables(
    spark: SparkSession, *fetches: tuple
) -> tuple[DataFrame, DataFrame]:
    """Build the fetch and raw line tables from (fetch ID, hour, fetch time, status, lines) tuples."""
    fetch_rows = [
        (fetch_id, at(hour), at(fetched_at), status)
        for fetch_id, hour, fetched_at, status, _ in fetches
    ]
    line_rows = [
        (fetch_id, line_no, line)
        for fetch_id, *_, lines in fetches
        for line_no, line in enumerate(lines, start=1)
    ]
    return make_dataframe(spark, schemas.FETCHES, fetch_rows), make_dataframe(
        spark, schemas.RAW_LINES, line_rows
    )


def make_event(
    id,
    created_at="22 12:00",
    login="ann",
    repo="ann/app",
    type="PushEvent",
    loaded="22 13:05",
):
    """Build a row for the warehouse source table."""
    return (id, type, login, repo, at(created_at), at(loaded))


def make_staged_event(*args, **kwargs) -> tuple:
    """Build a staging table row from :func:`make_event`."""
    *fields, created_at, _ = make_event(*args, **kwargs)
    return (
        *fields,
        created_at,
        created_at and created_at.date(),
        created_at and created_at.replace(minute=0),
    )


def events(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_dataframe(spark, schemas.WAREHOUSE_EVENTS, rows)


def write_gzip(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))


def list_data_files(*folder: str) -> set[Path]:
    """List Parquet and gzip files recursively. Rewrites are detectable as Spark never reuses file names."""
    root = Path(str(Path(*folder)).removeprefix("file:"))
    return {path for path in root.rglob("*") if path.suffix in (".parquet", ".gz")}
