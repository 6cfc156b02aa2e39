"""Date and time arithmetic on ``timestamp_ntz`` values interpreted as UTC.

All expressions are independent of the session time zone. ``date_trunc`` and ``timestamp_diff``
are avoided because they depend on it, which shifts their results around DST transitions.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    datediff,
    floor,
    hour,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    substr,
    timestamp_add,
    trunc,
    unix_micros,
    when,
)

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)

# Matches an ISO-8601 timestamp with an optional offset; group 1 is everything before the offset.
_ISO_TIME = (
    r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?\z"
)
# Captures the fields of less common formats: no separators, no minutes, or a decimal comma.
_ISO_PARTS = r"\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(?=[Z+-]|\z)"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal."""
    return lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def start_of_day(day: date) -> Column:
    """Return the start of a day as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` column to ``timestamp_ntz`` in UTC."""
    return start_of_day(date(1970, 1, 1)) + unix_micros(timestamp) * lit(MICROSECOND)


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 calendar date and time to UTC, or null if invalid. No offset means UTC."""
    expanded = regexp_replace(text, _ISO_PARTS, r"$1-$2-$3T$4:$5:$6.$7\0")
    normalized = regexp_replace(expanded, r"(?<=:)(?=:?\.0(?:[Z+-]|\z))", "00")
    fallback = when(text.rlike(_ISO_PARTS), _parse_common_iso_format(normalized))
    return coalesce(_parse_common_iso_format(text), fallback)


def _parse_common_iso_format(text: Column) -> Column:
    local_time = regexp_extract(text, _ISO_TIME, 1)
    offset = replace(substr(text, length(local_time) + 1), lit(":"))
    hhmm = rpad(offset, 5, "0").try_cast("int")
    minutes = (hhmm / 100).cast("int") * 60 + hhmm % 100
    offset_minutes = when(offset.isin("Z", ""), 0).otherwise(minutes)
    return timestamp_add(
        "MINUTE", -offset_minutes, local_time.try_cast("timestamp_ntz")
    )


def date_of(time: Column) -> Column:
    """Cast a timestamp to a date."""
    return time.cast("date")


def hour_floor(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add("HOUR", hour(time), date_of(time).cast("timestamp_ntz"))


def week_start(time: Column) -> Column:
    """Return the Monday of the week containing a timestamp."""
    return trunc(date_of(time), "week")


def time_bucket_index(time: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp."""
    return call_function("div", time - timestamp_literal(datetime.min), lit(width))


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of a bucket. Inverse of :func:`time_bucket_index`."""
    return timestamp_literal(datetime.min) + bucket_index * lit(width)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor((end - start).cast("decimal(18, 6)")).cast("long")


def clock_hours_between(start: Column, end: Column) -> Column:
    """Return the hours from ``start`` to ``end`` after truncating both to the hour."""
    days = datediff(date_of(end), date_of(start)).cast("long")
    return days * 24 + hour(end) - hour(start)
