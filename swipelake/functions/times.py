"""UTC timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"^\d{4}-\d\d?-\d\d?"
_ZONED_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[T ][\d:.]+ ?[A-Z+-]"

# Formats without a time zone, mapped to the suffix that completes each as a UTC timestamp.
_UTC_SUFFIXES = {
    _DATE_PATTERN + r"[T ]\d\d?:\d\d?:[\d.]+\z": "Z",
    _DATE_PATTERN + r"[T ]\d\d?:\d\d?\z": ":00Z",
    _DATE_PATTERN + r"\z": "T00:00:00Z",
}

# Datetime pattern letters for a time zone or UTC offset.
_ZONE_LETTERS = set("VzOXxZ")


def event_time(text: Column | str, patterns: Sequence[str] = ()) -> Column:
    """Parse an ISO-8601 date or datetime into a timestamp, returning null if it cannot be parsed.

    The zone defaults to UTC and the time to midnight. Fractional seconds are truncated to microseconds.
    Time-only values also return null, because their result would depend on the day they are replayed.

    Args:
        patterns: Fallback Spark datetime patterns, such as "dd/MM/yyyy HH:mm", tried in order.
    """
    text = F.trim(text)
    zoned_text = F.when(text.rlike(_ZONED_TIMESTAMP_PATTERN), text)
    for regex, suffix in _UTC_SUFFIXES.items():
        zoned_text = zoned_text.when(text.rlike(regex), F.concat(text, F.lit(suffix)))
    return F.coalesce(
        zoned_text.try_cast("timestamp"),
        *(_parse_with_pattern(text, pattern) for pattern in patterns),
    )


def _parse_with_pattern(text: Column, pattern: str) -> Column:
    unquoted = "".join(pattern.split("'")[::2])
    if _ZONE_LETTERS.isdisjoint(unquoted):
        text = F.concat(text, F.lit(" Z"))
        pattern = pattern + " X"
    return F.try_to_timestamp(text, F.lit(pattern))


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned period."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned period containing `timestamp`: 0 at the epoch, negative before it."""
    return F.call_function(
        "div",
        F.unix_micros(period_start(timestamp, duration)),
        F.lit(to_micros(duration)),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def shift_time(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift `timestamp` by `offset`, which may be negative."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole microseconds elapsed from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / to_micros(SECOND)
