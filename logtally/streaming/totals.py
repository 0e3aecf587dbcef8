"""Running totals: each micro-batch is aggregated independently and merged into the stored table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.measures import hits_and_bytes, sum_or_zero, sums
from logtally.functions.periods import (
    HOUR_SECONDS,
    period_start,
    time_bucket_start,
    utc_date,
)
from logtally.plans.text.counts import ngram_counts
from logtally.sources.access_log import filter_not_null
from logtally.sources.scratch import cached
from logtally.sources.store import Store, Table, Writer
from logtally.sources.tables import SCHEMAS
from logtally.streaming.sink import write_batches

DAILY_STATUS = Table.by_period(
    "daily_status", "log_date date, status string, hits bigint, total_bytes bigint"
)
HOURLY_STATUS = Table.by_period(
    "hourly_status",
    "hour_start timestamp, status string, hits bigint, total_bytes bigint, late_hits bigint",
)
LATE_LINES = Table("late_lines", SCHEMAS["access_log"])


def ngram_table(n: int) -> Table:
    return Table(
        f"corpus_counts_{n}", "corpus string, ngram string, occurrences bigint"
    )


def stream_daily_status_totals(
    log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain hit and byte totals per day and status. Late lines count towards their original log date."""
    keys = ["log_date", "status"]

    def write_batch(writer: Writer, batch_df: DataFrame) -> None:
        totals_df = batch_df.groupBy(*keys).agg(*hits_and_bytes())
        totals_df = totals_df.withColumn(
            "period", period_start("log_date", store.period)
        )
        writer.merge(DAILY_STATUS, totals_df, keys, sums("hits", "total_bytes"))

    return write_batches(
        filter_not_null(log, *keys).select(*keys, "bytes"),
        store,
        DAILY_STATUS.name,
        write_batch,
        every,
    )


def total_hourly_status(
    log: DataFrame,
    store: Store,
    every: str | None = None,
    late_after_seconds: int = HOUR_SECONDS,
) -> StreamingQuery:
    """Maintain hit and byte totals per UTC hour and status. Late lines are counted and stored separately.

    Lateness is each line's delay from request to collection, so the result does not depend on batch boundaries.
    """
    keys = ["hour_start", "status"]
    delay_micros = unix_micros("collected_at") - unix_micros("request_time")
    raw_record = struct("line_id", "server_name", "collected_at", "line")
    requests_df = filter_not_null(log, "request_time", "status").select(
        time_bucket_start("request_time", HOUR_SECONDS).alias("hour_start"),
        "status",
        "bytes",
        when(delay_micros > late_after_seconds * 1_000_000, raw_record).alias("late"),
    )

    def write_batch(writer: Writer, batch_df: DataFrame) -> None:
        is_on_time = col("late").isNull()
        with cached(batch_df):
            totals_df = batch_df.groupBy(*keys).agg(
                count_if(is_on_time).alias("hits"),
                sum_or_zero(when(is_on_time, col("bytes"))).alias("total_bytes"),
                count("late").alias("late_hits"),
            )
            totals_df = totals_df.withColumn(
                "period", period_start(utc_date("hour_start"), store.period)
            )
            writer.merge(
                HOURLY_STATUS, totals_df, keys, sums("hits", "total_bytes", "late_hits")
            )
            writer.append(
                LATE_LINES,
                batch_df.filter(~is_on_time).select("late.*").hint("rebalance"),
            )

    return write_batches(requests_df, store, HOURLY_STATUS.name, write_batch, every)


def count_ngrams(
    lines: DataFrame, store: Store, every: str | None = None, n: int = 2
) -> StreamingQuery:
    """Maintain running counts of character n-grams per corpus."""
    table = ngram_table(n)

    def write_batch(writer: Writer, batch_df: DataFrame) -> None:
        writer.merge(
            table,
            ngram_counts(batch_df, n=n, by=["corpus"]),
            ["corpus", "ngram"],
            sums("occurrences"),
        )

    return write_batches(
        lines.select("corpus", "line"), store, table.name, write_batch, every
    )
