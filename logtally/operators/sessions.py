"""Sessionisation: group each key's events into sessions separated by an inactivity gap.

Events are pre-aggregated into spans, one per key and time bucket, before any shuffle. However many events a key
has, the window that merges its spans into sessions processes at most one row per time bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from logtally.functions.periods import seconds_between, time_bucket_index


def aggregate_event_spans(
    events: DataFrame,
    keys: Sequence[Column | str],
    time_col: str,
    gap_seconds: int,
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregate events by key and time bucket. A bucket is ``gap_seconds`` long, so it cannot overlap two sessions."""
    return (
        events.groupBy(*keys, time_bucket_index(time_col, gap_seconds).alias("_slot"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            *measures
        )
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, measures: Sequence[Column]
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap_seconds`` apart.

    Sessions are also spans, so stored sessions can be merged with the spans of new events.
    """
    window = Window.partitionBy(*keys).orderBy("session_start")
    latest_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_after_pause", seconds_between(latest_end, "session_start") > gap_seconds
        )
        .withColumn("_session", count_if("_after_pause").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *measures
        )
        .drop("_session")
    )
