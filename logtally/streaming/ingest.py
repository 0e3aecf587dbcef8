"""Streaming ingestion of all log lines into a typed table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logtally.functions.log_fields import COMMON_FIELDS, COMMON_FIELDS_SCHEMA
from logtally.functions.periods import period_start, utc_date
from logtally.sources.store import Store, Table, Writer
from logtally.streaming.sink import write_batches

LINES = Table.by_period(
    "lines", f"line_id bigint, collected_at timestamp, {COMMON_FIELDS_SCHEMA}"
)


def ingest_lines(
    log: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append lines, deduplicating on ``line_id`` regardless of how late a duplicate arrives."""

    def write_batch(writer: Writer, batch_df: DataFrame) -> None:
        with store.unseen(LINES, batch_df, "line_id", "collected_at") as new_df:
            writer.append(LINES, new_df)

    period = period_start(utc_date("collected_at"), store.period).alias("period")
    return write_batches(
        log.select("line_id", "collected_at", *COMMON_FIELDS, period),
        store,
        LINES.name,
        write_batch,
        every,
    )
