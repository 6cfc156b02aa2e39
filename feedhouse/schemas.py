"""Explicit schemas for every layer. Nothing is inferred, so even empty folders can be read."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema of nullable columns, appended to the fields of ``base`` if given."""
    new_fields = [StructField(name, data_type) for name, data_type in types.items()]
    return StructType([*(base or []), *new_fields])


FETCHES = columns(
    fetch_id=LONG, archive_hour=TIMESTAMP_NTZ, fetched_at=TIMESTAMP_NTZ, http_status=INT
)
RAW_LINES = columns(fetch_id=LONG, line_no=LONG, raw_line=TEXT)
CHECKED_LINES = columns(RAW_LINES, violation=TEXT, field=TEXT, outcome=TEXT)
FETCH_VERDICTS = columns(
    FETCHES,
    valid_lines=LONG,
    invalid_lines=LONG,
    first_invalid_line_no=LONG,
    violation=TEXT,
    field=TEXT,
    verdict=TEXT,
)

ACCOUNT = columns(id=LONG, login=TEXT)
REPOSITORY = columns(id=LONG, name=TEXT)
BRONZE_RECORD = columns(
    id=TEXT, type=TEXT, actor=ACCOUNT, repo=REPOSITORY, created_at=TEXT
)
BRONZE_EVENTS = columns(
    BRONZE_RECORD, org=ACCOUNT, payload=TEXT, archive_hour=TIMESTAMP_NTZ
)

FLAT_EVENT = columns(
    id=TEXT, type=TEXT, actor_login=TEXT, repo_name=TEXT, created_at_ts=TIMESTAMP_NTZ
)
SILVER = columns(FLAT_EVENT, event_date=DATE)
WAREHOUSE_EVENTS = columns(FLAT_EVENT, loaded_at=TIMESTAMP_NTZ)

STAGING = columns(
    event_id=TEXT,
    event_type=TEXT,
    actor_login=TEXT,
    repo_name=TEXT,
    created_at_ts=TIMESTAMP_NTZ,
    event_day=DATE,
    event_hour=TIMESTAMP_NTZ,
)
ACTORS = columns(actor_login=TEXT)
REPOS = columns(repo_name=TEXT)
EVENT_TYPES = columns(event_type=TEXT, event_category=TEXT)
FACTS = columns(
    event_id=TEXT,
    actor_login=TEXT,
    event_type=TEXT,
    event_category=TEXT,
    repo_name=TEXT,
    created_at_ts=TIMESTAMP_NTZ,
    event_day=DATE,
    event_hour=TIMESTAMP_NTZ,
)
FACT_CHANGES = columns(
    event_id=TEXT,
    change_kind=TEXT,
    event_type=TEXT,
    actor_login=TEXT,
    repo_name=TEXT,
    created_at_ts=TIMESTAMP_NTZ,
    previous_event_day=DATE,
)
MERGED_LOADS = columns(loaded_until=TIMESTAMP_NTZ)
HOURLY_COUNTS = columns(
    event_hour=TIMESTAMP_NTZ, event_type=TEXT, events=LONG, updated_by=TEXT, day=DATE
)

ACCOUNT_LABELS = columns(actor_login=TEXT, is_automated=BOOLEAN, reviewed_on=DATE)
