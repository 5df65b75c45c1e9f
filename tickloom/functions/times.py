"""Timestamp arithmetic and formatting in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions.numbers import floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# ISO 8601 calendar dates and times. Groups: year, month, day, hour, minute, second, fraction, offset.
_ISO_8601 = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(?:Z|([+-]\d\d(?::?\d\d)?))?)?\z"
)
_ISO_8601_FULL = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"


def to_micros(span: timedelta) -> int:
    """Convert `span` to microseconds."""
    return span // MICROSECOND


def from_epoch_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def add_duration(time: Column | str, span: timedelta) -> Column:
    """Add `span` to `time` as elapsed time."""
    return timestamp_micros(unix_micros(time) + to_micros(span))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / to_micros(SECOND)


def is_within(start: Column | str, end: Column | str, span: timedelta) -> Column:
    """Return whether `end` is at most `span` after `start`."""
    return micros_between(start, end) <= to_micros(span)


def time_bucket_index(time: Column | str, width: timedelta) -> Column:
    """Return the number of whole buckets of `width` between the epoch and `time`."""
    return floor_div(unix_micros(time), to_micros(width))


def slot_start(time: Column | str, width: timedelta) -> Column:
    """Round `time` down to a multiple of `width` since the epoch."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(width))))


def time_bucket_ceiling(time: Column | str, width: timedelta) -> Column:
    """Round `time` up to a multiple of `width` since the epoch."""
    return slot_start(add_duration(time, width - MICROSECOND), width)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of `time`."""
    return date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def _format_time_field(time: Column | str, unit: timedelta, modulus: int) -> Column:
    """Format one time-of-day field as a zero-padded string."""
    value = pmod(time_bucket_index(time, unit), lit(modulus))
    return lpad(value.cast("string"), len(str(modulus - 1)), "0")


def format_minute(time: Column | str, separator: str = " ") -> Column:
    """Format `time` to minute precision, e.g. `2025-02-27 02:09`."""
    hour_minute = concat(
        _format_time_field(time, HOUR, 24),
        lit(":"),
        _format_time_field(time, MINUTE, 60),
    )
    return concat(utc_date(time).cast("string"), lit(separator), hour_minute)


def iso_text(time: Column | str) -> Column:
    """Format `time` as ISO 8601, e.g. `2025-03-06T01:02:03.450000+00:00`, omitting fractional seconds if zero."""
    micros = _format_time_field(time, MICROSECOND, to_micros(SECOND))
    fraction = when(micros == "000000", "").otherwise(concat(lit("."), micros))
    return concat(
        format_minute(time, "T"),
        lit(":"),
        _format_time_field(time, SECOND, 60),
        fraction,
        lit("+00:00"),
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; return null if invalid."""
    expanded = regexp_replace(text, _ISO_8601, r"$1-$2-$3T$4:$5:$6.$7\0UTC$8")
    zero_filled = regexp_replace(expanded, r"(?<=[T:])(?=[:.])", "00")
    normalized = when(text.rlike(_ISO_8601_FULL), text).when(
        text.rlike(_ISO_8601), zero_filled
    )
    return normalized.try_cast("timestamp")
