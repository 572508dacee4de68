"""Parsing and formatting of feed timestamps.

Feed strings are parsed into two representations. An *instant* is a full-precision ``timestamp``.
A *minute* is a ``timestamp_ntz`` holding UTC time truncated to the minute, which tables store as
``yyyy-MM-dd HH:mm``. All expressions are independent of the session time zone, and unparseable
input returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60

# These patterns validate the format. Out-of-range dates and hours are rejected by the cast.
_DATE = r"\d{4}-\d\d-\d\d"
_LOCAL_TIME = rf"^{_DATE}T\d\d:\d\d:[0-5]\d(?:\.\d++)?+"
_OFFSET = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"

# Timestamps that have a whole-hour offset and can be validated without a cast.
_NON_LEAP_MONTH_DAY = (
    r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
)
_WHOLE_HOUR_OFFSET_TIMESTAMP = rf"^\d{{4}}-{_NON_LEAP_MONTH_DAY}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d++)?+[+-](?:0\d|1[0-8]):00\z"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _byte_substring(text: Column, start: int, length: int) -> Column:
    """Extract a substring by byte position, which avoids scanning for character boundaries."""
    return F.substring(text.cast("binary"), start, length).cast("string")


def _local_minute(text: Column) -> Column:
    return as_minute(_byte_substring(text, 1, len("yyyy-MM-ddTHH:mm")))


def is_iso_time(text: Column) -> Column:
    """Check whether a string is a valid ISO timestamp. Much cheaper than fully parsing it."""
    return (
        text.rlike(rf"{_LOCAL_TIME}(?:{_OFFSET}|Z)?\z")
        & _local_minute(text).isNotNull()
    )


def iso_instant(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset."""
    with_offset = F.when(text.rlike(rf"{_LOCAL_TIME}(?:{_OFFSET}|Z)\z"), text).when(
        text.rlike(rf"{_LOCAL_TIME}\z"), F.concat(text, F.lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def iso_minute(text: Column) -> Column:
    """Parse an ISO timestamp into UTC, truncated to the minute.

    Subtracting the offset is twice as fast as having Spark resolve it as a time zone.
    """
    hours = _byte_substring(text, -6, 3).cast("int")
    signed_minutes = F.concat(
        _byte_substring(text, -6, 1), _byte_substring(text, -2, 2)
    ).cast("int")
    offset = F.when(
        text.rlike(rf"{_LOCAL_TIME}{_OFFSET}\z"), hours * 60 + signed_minutes
    ).when(text.rlike(rf"{_LOCAL_TIME}Z?\z"), 0)
    return _local_minute(text) - offset.cast("interval minute")


def utc_minute(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC ``timestamp_ntz``, truncated to the minute."""
    return _epoch() + slot_index(timestamp, 60).cast("interval minute")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        slot_index(timestamp, 60 * MINUTES_PER_DAY).cast("int")
    )


def format_minute(minute: Column) -> Column:
    """Format a minute-precision timestamp as ``yyyy-MM-dd HH:mm``."""
    return F.substring_index(minute.cast("string"), ":", 2)


def iso_minute_text(text: Column) -> Column:
    """Convert an ISO timestamp to a ``yyyy-MM-dd HH:mm`` string in UTC.

    If only the hour changes, a fast path replaces it in the string to avoid parsing and formatting.
    """
    utc_hour = _byte_substring(text, 12, 2).cast("int") - _byte_substring(
        text, -6, 3
    ).cast("int")
    same_day_hour = F.get(F.lit([f" {hour:02}" for hour in range(24)]), utc_hour)
    fast_path = F.concat(
        _byte_substring(text, 1, 10), same_day_hour, _byte_substring(text, 14, 3)
    )
    return F.coalesce(
        F.when(text.rlike(_WHOLE_HOUR_OFFSET_TIMESTAMP), fast_path),
        format_minute(iso_minute(text)),
    )


def as_minute(minute: Column) -> Column:
    """Cast a stored minute string to ``timestamp_ntz``; a no-op if it already has that type."""
    return minute.try_cast("timestamp_ntz")


def epoch_minute(minute: Column) -> Column:
    """Return the number of minutes since the Unix epoch."""
    return (as_minute(minute) - _epoch()).cast("interval minute").cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (as_minute(end) - as_minute(start)).cast("interval minute").try_cast("int")


def slot_index(timestamp: Column, slot_seconds: int) -> Column:
    """Return the index of the slot (fixed-width time bucket) containing a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / slot_seconds)


def slot_start(slot: Column, slot_seconds: int) -> Column:
    """Return the start timestamp of a slot."""
    return F.timestamp_seconds(slot * slot_seconds)


def valid_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return F.when(text.rlike(rf"^{_DATE}\z"), text.try_cast("date"))


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def clock_minute(text: Column) -> Column:
    """Truncate a strict ``HH:mm:ss`` time to ``HH:mm``, returning null if it is invalid."""
    return F.when(
        text.rlike(r"^(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"), F.substring(text, 1, 5)
    )
