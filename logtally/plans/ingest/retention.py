"""Log retention: limit storage growth by rolling up expired lines into daily totals."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logtally.functions.measures import hits_and_bytes, sums
from logtally.functions.periods import period_start
from logtally.sources.store import NULL_PARTITION, Load, Store, Table
from logtally.sources.tables import SCHEMAS

RETAINED_LINES = Table.by_period(
    "kept_lines", f"{SCHEMAS['access_log']}, log_date date, status string, bytes bigint"
)
EXPIRED_TOTALS = Table(
    "retired_totals", "log_date date, status string, hits bigint, total_bytes bigint"
)

_GROUP_KEYS = ["log_date", "status"]


def add_lines(store: Store, load: Load, log: DataFrame) -> None:
    """Append each line to the period partition for its log date. An already committed load is skipped."""
    if not store.has(load):
        with store.loading(load) as writer:
            writer.append(
                RETAINED_LINES,
                log.withColumn("period", period_start("log_date", store.period)),
            )


def roll_up_expired_lines(store: Store, cutoff: date) -> None:
    """Replace the lines dated before ``cutoff`` with daily totals in one commit, then compact the remaining files.

    Only partitions that start before the cutoff are read. Undated lines are retained, and the operation is idempotent.
    The store deletes the replaced directories after its ``retention_seconds``.
    """
    partitions = [
        name
        for name in store.partitions(RETAINED_LINES) - {NULL_PARTITION}
        if name < cutoff.isoformat()
    ]
    lines = store.read(RETAINED_LINES, partitions)
    is_expired = col("log_date") < cutoff
    if not lines.filter(is_expired).isEmpty():
        totals = lines.filter(is_expired).groupBy(_GROUP_KEYS).agg(*hits_and_bytes())
        with store.loading(store.next_load("retirement")) as writer:
            writer.merge(
                EXPIRED_TOTALS, totals, _GROUP_KEYS, sums("hits", "total_bytes")
            )
            writer.replace(RETAINED_LINES, lines.filter(~is_expired), partitions)
    store.compact(RETAINED_LINES)


def daily_totals(store: Store) -> DataFrame:
    """Return the retained and expired line counts and their combined bytes per day and status."""
    retained, expired = store.read_together(RETAINED_LINES, EXPIRED_TOTALS)
    combined = (
        retained.groupBy(_GROUP_KEYS)
        .agg(*hits_and_bytes())
        .withColumnRenamed("hits", "kept_lines")
        .unionByName(
            expired.withColumnRenamed("hits", "retired_lines"), allowMissingColumns=True
        )
    )
    return (
        combined.fillna(0)
        .groupBy(_GROUP_KEYS)
        .agg(*sums("kept_lines", "retired_lines", "total_bytes"))
    )
