"""Parsed log table, partitioned by date so that each day can be read or overwritten independently."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from logtally.functions.log_fields import (
    COMMON_FIELDS_SCHEMA,
    format_log_date,
    is_on_date,
)
from logtally.functions.measures import sum_or_zero
from logtally.sources.access_log import parse_log
from logtally.sources.store import Load, Store, Table
from logtally.sources.tables import SCHEMAS

LOG = Table(
    "log", f"{SCHEMAS['access_log']}, {COMMON_FIELDS_SCHEMA}", partition_by="log_date"
)


def append_lines(store: Store, load: Load, lines: DataFrame) -> None:
    """Append lines to their date partitions, skipping committed loads. Undated lines get a separate partition."""
    if not store.has(load):
        with store.loading(load) as writer:
            writer.append(LOG, parse_log(lines))


def overwrite_day(store: Store, day: date, lines: DataFrame) -> None:
    """Overwrite one day's partition with the matching rows from ``lines``, leaving other partitions untouched."""
    day_rows = parse_log(
        lines.filter(col("line").contains(format_log_date(day)))
    ).filter(is_on_date(day))
    with store.loading(store.next_load("reload")) as writer:
        writer.replace(LOG, day_rows, [day.isoformat()])


def read_day(store: Store, day: date) -> DataFrame:
    """Read one day's partition without listing the others."""
    return store.read(LOG, [day.isoformat()])


def summarize_stored_days(store: Store) -> DataFrame:
    """Return the row count, distinct line count and total bytes for each stored day."""
    return (
        store.read(LOG)
        .groupBy("log_date")
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("line_id").alias("distinct_lines"),
            sum_or_zero("bytes").alias("total_bytes"),
        )
    )
