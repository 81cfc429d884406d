"""Strict date parsing and UTC date and hour helpers that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse a strict yyyyMMdd date, returning null if it is invalid."""
    iso_text = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(F.length(text) == 8, iso_date(iso_text))


def format_compact_date(day: Column) -> Column:
    """Format a date as yyyyMMdd, as expected by the weather service."""
    return F.replace(day.cast("string"), F.lit("-"))


def in_period(day: Column, start: date | None, end: date | None) -> Column:
    """Check whether a date is within an inclusive range. A bound of None leaves that side unbounded."""
    return (F.lit(True) if start is None else day >= start) & (
        F.lit(True) if end is None else day <= end
    )


def time_bucket_start(timestamp: Column, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned time bucket."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return time_bucket_start(timestamp, SECONDS_PER_HOUR)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
