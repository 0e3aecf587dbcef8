"""Backfills of the streaming jobs over the tables in a data directory. Each returns its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logtally.plans.reports.questions import default_report_specs
from logtally.session import limit_listing_parallelism, unless_set
from logtally.sources.access_log import parse_log
from logtally.sources.backfill import (
    files_per_batch,
    create_scratch_store,
    stream_table,
)
from logtally.sources.scratch import scratch_path, temporary_scratch
from logtally.sources.store import Store
from logtally.sources.tables import read_repartitioned, table_bytes
from logtally.sources.text_files import stream_lines
from logtally.sources.uploads import export_uploads, is_hidden
from logtally.streaming import alerts, ingest, reports, sessions, totals

BYTES_PER_TASK = 1 << 30


def _run_backfill(
    job: Callable[[DataFrame, Store], StreamingQuery],
    spark: SparkSession,
    data_dir: str,
) -> Store:
    store = create_scratch_store(spark)
    # Adaptive query execution does not resize streaming state partitions as it does batch shuffle partitions.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        table_bytes(spark, data_dir, "access_log") // BYTES_PER_TASK,
    )
    with temporary_scratch(spark), unless_set(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        job(
            parse_log(stream_table(spark, data_dir, "access_log")), store
        ).awaitTermination()
    return store


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each streamed line into a typed table exactly once."""
    return (
        _run_backfill(ingest.ingest_lines, spark, data_dir)
        .read(ingest.LINES)
        .drop("period")
    )


def stream_running_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine standard reports, updating them after each micro-batch."""
    report_specs = default_report_specs()
    store = _run_backfill(
        partial(reports.keep_answers_current, questions=report_specs), spark, data_dir
    )
    return reports.read_current_results(store, report_specs)


def stream_hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per hour and status, counting lines over an hour late separately."""
    return (
        _run_backfill(totals.total_hourly_status, spark, data_dir)
        .read(totals.HOURLY_STATUS)
        .drop("period")
    )


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build client sessions, extending and merging them as lines arrive in any order."""
    return sessions.current_sessions(
        _run_backfill(sessions.keep_sessions_current, spark, data_dir)
    )


def stream_not_found_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for clients with 404s on ten or more distinct resources within ten minutes."""
    return (
        _run_backfill(alerts.alert_on_scans, spark, data_dir)
        .read(alerts.ALERTS)
        .drop("period")
    )


def stream_daily_bytes_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per day and status from a watched folder of log files."""
    store = create_scratch_store(spark)
    with temporary_scratch(spark), limit_listing_parallelism(spark):
        export_dir = scratch_path(spark, "log-files")
        file_count = export_uploads(
            read_repartitioned(spark, data_dir, "log_files").filter(~is_hidden()),
            export_dir,
        )
        lines_df = stream_lines(spark, export_dir, files_per_batch(file_count))
        totals.stream_daily_status_totals(parse_log(lines_df), store).awaitTermination()
    return store.read(totals.DAILY_STATUS).drop("period")


def stream_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of character bigrams per corpus."""
    store = create_scratch_store(spark)
    with temporary_scratch(spark):
        totals.count_ngrams(
            stream_table(spark, data_dir, "text_lines"), store, n=2
        ).awaitTermination()
    return store.read(totals.ngram_table(2))
