"""Incremental hit and byte totals per day and client, handling new, late-arriving and redelivered lines."""

from pyspark.sql import DataFrame

from logtally.functions.measures import hits_and_bytes, sums
from logtally.functions.periods import period_start, utc_date
from logtally.sources.access_log import filter_not_null
from logtally.sources.scratch import cached
from logtally.sources.store import Load, Store, Table

COUNTED_LINES = Table.by_period("counted_lines", "line_id bigint")
DAILY_CLIENT_TOTALS = Table.by_period(
    "client_days", "log_date date, client_ip string, hits bigint, total_bytes bigint"
)


def upsert_client_totals(store: Store, load: Load, log: DataFrame) -> None:
    """Merge previously uncounted lines into the client totals for their log dates.

    Counted line IDs are written in the same commit as the totals, so each line is counted exactly once across
    loads. The IDs are partitioned by collection time, so an in-order load only deduplicates against the latest
    partition, no matter how late its lines arrive.
    """
    if store.has(load):
        return
    keys = ["log_date", "client_ip"]
    collection_period = period_start(utc_date("collected_at"), store.period).alias(
        "period"
    )
    lines = filter_not_null(log, *keys).select(
        "line_id", *keys, "bytes", collection_period
    )
    with store.loading(load) as writer, store.unseen(
        COUNTED_LINES, lines, "line_id"
    ) as new_lines, cached(new_lines):
        writer.append(COUNTED_LINES, new_lines)
        totals = (
            new_lines.groupBy(*keys)
            .agg(*hits_and_bytes())
            .withColumn("period", period_start("log_date", store.period))
        )
        writer.merge(DAILY_CLIENT_TOTALS, totals, keys, sums("hits", "total_bytes"))
