"""Timestamp arithmetic, parsing and formatting. All functions use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_DATETIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def timestamp_or_now(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` as a literal, defaulting to the current time. Naive datetimes are treated as UTC."""
    timestamp = timestamp or datetime.now(timezone.utc)
    if timestamp.tzinfo is None:
        timestamp = timestamp.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit((timestamp - _EPOCH) // timedelta(microseconds=1)))


def add_micros(time: Column | str, micros: Column | int) -> Column:
    """Add an exact number of microseconds to ``time``."""
    return F.timestamp_micros(F.unix_micros(time) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed, fractional number of seconds from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_SECOND


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count full 24-hour periods (not calendar days) from ``start`` to ``end``, truncating toward zero."""
    return F.call_function(
        "div", micros_between(start, end), F.lit(MICROS_PER_DAY)
    ).cast("int")


def epoch_hour(time: Column | str) -> Column:
    """Return ``time`` as hours since the Unix epoch, rounded down."""
    return F.floor(F.unix_seconds(time) / (MICROS_PER_HOUR // MICROS_PER_SECOND))


def hour_start(hour: Column) -> Column:
    """Convert an ``epoch_hour`` value to the timestamp at the start of that hour."""
    return F.timestamp_micros(hour * MICROS_PER_HOUR)


def utc_date(time: Column | str) -> Column:
    """Return the calendar date of ``time`` in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / (MICROS_PER_DAY // MICROS_PER_SECOND)).cast(
            "int"
        )
    )


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.fraction][+HH:MM]``, defaulting to UTC. Any other format gives null."""
    is_well_formed = text.rlike(_DATETIME_PATTERN + r"(\.\d+)?([+-]\d\d:\d\d)?\z")
    has_offset = F.substring(text, -len("+03:00"), 1).isin("+", "-")
    return F.when(
        is_well_formed, F.concat(text, F.when(has_offset, "").otherwise("Z"))
    ).try_cast("timestamp")


def parse_utc_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]`` as UTC. An offset or any other format gives null."""
    is_well_formed = text.rlike(_DATETIME_PATTERN + r"(\.\d{1,6})?\z")
    return F.when(is_well_formed, F.concat(text, F.lit("Z"))).try_cast("timestamp")


def format_time(time: Column | str) -> Column:
    """Format ``time`` as ``YYYY-MM-DD HH:MM:SS`` in UTC, with six fractional digits unless they are all zero."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(time), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    # date_format would convert through the session time zone and shift times that fall in a DST gap.
    text = utc_ntz.cast("string")
    padded_text = F.rpad(text, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0")
    return F.when(F.unix_micros(time) % MICROS_PER_SECOND == 0, text).otherwise(
        padded_text
    )
