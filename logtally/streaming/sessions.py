"""Streaming sessionization of client requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.measures import hits_and_bytes, sums
from logtally.functions.periods import period_start, utc_date
from logtally.operators.joins import join_unsalted
from logtally.operators.sessions import aggregate_event_spans, merge_spans
from logtally.plans.visits.sessions import SESSION_GAP_SECONDS
from logtally.sources.access_log import filter_not_null
from logtally.sources.scratch import cached, stage
from logtally.sources.store import Store, Table, Writer
from logtally.streaming.sink import write_batches

_SESSION_SCHEMA = "client_ip string, session_start timestamp, session_end timestamp, hits bigint, total_bytes bigint"


def _compact_changelog(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(changes.drop("change").columns)
        .agg(*sums("change"))
        .filter(col("change") != 0)
    )


# Each changelog row inserts a session or, with a ``change`` of -1, retracts a superseded one. A partition name
# holds the first days (as days since the epoch) of the periods in which its sessions start and end.
SESSIONS = Table(
    "sessions",
    f"{_SESSION_SCHEMA}, periods string, change bigint",
    "periods",
    _compact_changelog,
)


def current_sessions(store: Store) -> DataFrame:
    """Read the sessions as of the last committed micro-batch."""
    return store.read(SESSIONS).drop("periods", "change")


def keep_sessions_current(
    log: DataFrame,
    store: Store,
    every: str | None = None,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Merge each micro-batch into the stored sessions; a late line may extend one session or merge two.

    Partition names encode the time range of their sessions. Each batch looks up its clients in the partitions
    that overlap its own time ranges, padded by the session gap, and appends only the sessions that changed.
    """
    granularity = store.period

    def period_epoch_day(ts_col: str, offset_seconds: int = 0) -> Column:
        return unix_date(
            period_start(
                utc_date(timestamp_seconds(unix_seconds(ts_col) + offset_seconds)),
                granularity,
            )
        )

    def write_batch(writer: Writer, batch_df: DataFrame) -> None:
        with cached(
            aggregate_event_spans(
                batch_df, ["client_ip"], "request_time", gap_seconds, hits_and_bytes()
            )
        ) as spans_df:
            ranges_df = spans_df.select(
                period_epoch_day("session_start", -gap_seconds),
                period_epoch_day("session_end", gap_seconds),
            )
            period_ranges = ranges_df.distinct().collect()
            partitions = [
                name
                for name in store.partitions(SESSIONS)
                if _overlaps(name, period_ranges)
            ]
            clients_df = spans_df.select("client_ip").distinct()
            changelog_df = join_unsalted(
                store.read_unsettled(SESSIONS, partitions),
                clients_df,
                ["client_ip"],
                "left_semi",
            )
            existing_df = stage(
                _compact_changelog(changelog_df).drop("periods", "change")
            )
            merged_df = merge_spans(
                existing_df.unionByName(spans_df),
                ["client_ip"],
                gap_seconds,
                sums("hits", "total_bytes"),
            )
            changes = merged_df.withColumn("change", lit(1)).unionByName(
                existing_df.withColumn("change", lit(-1))
            )
            partition_name = concat_ws(
                "_", period_epoch_day("session_start"), period_epoch_day("session_end")
            )
            writer.append(
                SESSIONS,
                _compact_changelog(changes).withColumn("periods", partition_name),
            )

    requests_df = filter_not_null(log, "request_time").select(
        "client_ip", "request_time", "bytes"
    )
    return write_batches(requests_df, store, SESSIONS.name, write_batch, every)


def _overlaps(partition: str, period_ranges: list[tuple[int, int]]) -> bool:
    start, end = map(int, partition.split("_"))
    return any(
        start <= range_end and range_start <= end
        for range_start, range_end in period_ranges
    )
