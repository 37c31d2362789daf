"""Time expressions. All of them use UTC, regardless of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    greatest,
    least,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

HOUR = 3600
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# The bounds of the years 1 to 9999, in epoch seconds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def parse_epoch_seconds(text: str) -> int:
    """Parse an ISO date or datetime into epoch seconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return int(parsed.replace(tzinfo=parsed.tzinfo or timezone.utc).timestamp())


def format_iso_date(seconds: int) -> str:
    """Format epoch seconds as a `YYYY-MM-DD` UTC date."""
    clamped_seconds = min(max(seconds, MIN_EPOCH_SECONDS), MAX_EPOCH_SECONDS)
    return (date(1970, 1, 1) + timedelta(days=clamped_seconds // DAY)).isoformat()


def to_epoch(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, rounding down."""
    return unix_seconds(timestamp)


def from_epoch(seconds: Column | int) -> Column:
    """Convert epoch seconds to a timestamp. Constants fold to literals for predicate pushdown."""
    return timestamp_seconds(lit(seconds))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact elapsed microseconds, negative if `end` precedes `start`."""
    return unix_micros(end) - unix_micros(start)


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the timestamp's `seconds`-long bucket, counted from the epoch."""
    return floor(to_epoch(timestamp) / seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return (pmod(to_epoch(timestamp), DAY) / HOUR).cast("int")


def to_clamped_timestamp(seconds: Column | str) -> Column:
    """Convert non-null epoch seconds to a timestamp, clamped to the years 1 to 9999."""
    return from_epoch(
        least(greatest(seconds, lit(MIN_EPOCH_SECONDS)), lit(MAX_EPOCH_SECONDS))
    )


def truncate_to_week(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")
