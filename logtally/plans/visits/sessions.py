"""Sessionization of client requests by inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from logtally.functions.log_fields import serves_page
from logtally.functions.measures import hits_and_bytes, sums
from logtally.operators.sessions import aggregate_event_spans, merge_spans
from logtally.sources.access_log import filter_not_null

# An inactivity gap longer than this ends a session or a visit.
SESSION_GAP_SECONDS = 1_800


def client_sessions(
    log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the start, end, hits, page views and bytes of every session."""
    measures = [*hits_and_bytes(), count_if(serves_page()).alias("page_views")]
    spans = aggregate_event_spans(
        filter_not_null(log, "request_time"),
        ["client_ip"],
        "request_time",
        gap_seconds,
        measures,
    )
    return merge_spans(
        spans, ["client_ip"], gap_seconds, sums("hits", "page_views", "total_bytes")
    )
