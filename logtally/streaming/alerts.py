"""Alerts for clients that get 404s on many distinct resources within a short window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.measures import sums
from logtally.functions.periods import period_start, utc_date
from logtally.operators.joins import join_lookup
from logtally.sources.access_log import filter_not_null
from logtally.sources.scratch import cached
from logtally.sources.store import Store, Table, Writer, get_partitions
from logtally.streaming.sink import write_batches

NOT_FOUND_HITS = Table.by_period(
    "misses", "client_ip string, window_start timestamp, resource string, hits bigint"
)
ALERTS = Table.by_period(
    "alerts",
    "client_ip string, window_start timestamp, resource_count bigint, hits bigint",
)


def alert_on_scans(
    log: DataFrame,
    store: Store,
    every: str | None = None,
    window: str = "10 minutes",
    slide: str = "5 minutes",
    min_resources: int = 10,
) -> StreamingQuery:
    """Upsert an alert once a client has 404s on at least ``min_resources`` distinct resources in a window.

    Each window's resources are stored as rows rather than as a set per client, so even a hot key is distributed
    across tasks and a late line can still trigger an alert for an old window. Each micro-batch recomputes only
    the windows it affects.
    """
    keys = ["period", "client_ip", "window_start"]

    def write_batch(writer: Writer, batch_df: DataFrame) -> None:
        hits_df = batch_df.groupBy(*batch_df.columns).agg(count("*").alias("hits"))
        with cached(
            hits_df.withColumn(
                "period", period_start(utc_date("window_start"), store.period)
            )
        ) as new_df:
            partitions = get_partitions(NOT_FOUND_HITS, new_df)
            existing_df = join_lookup(
                store.read(NOT_FOUND_HITS, partitions),
                new_df.select(keys).distinct(),
                keys,
                "left_semi",
            )
            alerts_df = (
                existing_df.unionByName(new_df)
                .groupBy(keys)
                .agg(count_distinct("resource").alias("resource_count"), *sums("hits"))
                .filter(col("resource_count") >= min_resources)
            )
            # Both counts increase monotonically, so the maximum is the latest value.
            agg_exprs = (F.max(name).alias(name) for name in ("resource_count", "hits"))
            writer.replace(
                ALERTS,
                store.read(ALERTS, partitions)
                .unionByName(alerts_df)
                .groupBy(keys)
                .agg(*agg_exprs),
                partitions,
            )
            writer.append(NOT_FOUND_HITS, new_df)

    not_found_df = filter_not_null(
        log.filter(col("status") == "404"), "resource", "request_time"
    )
    window_start = F.window("request_time", window, slide).start.alias("window_start")
    return write_batches(
        not_found_df.select("client_ip", window_start, "resource"),
        store,
        ALERTS.name,
        write_batch,
        every,
    )
