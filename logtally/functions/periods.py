"""Calendar arithmetic in UTC, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    month,
    timestamp_seconds,
    to_date,
    trunc,
    unix_seconds,
    year,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the start of the bucket containing the timestamp."""
    return timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return unix_seconds(end) - unix_seconds(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY_SECONDS).cast("int"))


def period_start(day: Column | str, period: str) -> Column:
    """Truncate a date to the start of its ``day``, ``week``, ``month``, ``quarter`` or ``year``."""
    if period not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown period: {period!r}")
    return to_date(day) if period == "day" else trunc(day, period)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return period_start(day, "month")


def month_number(day: Column | str) -> Column:
    """Return a sequential month index, for computing differences in calendar months."""
    return year(day) * 12 + month(day)
