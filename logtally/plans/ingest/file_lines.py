"""Table of lines from uploaded files, where the latest upload of a file name supersedes earlier ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from logtally.functions.measures import sum_or_zero
from logtally.functions.periods import period_start, utc_date
from logtally.operators.joins import join_unsalted, join_lookup
from logtally.operators.ranking import top_per_group
from logtally.sources.access_log import parse_log
from logtally.sources.scratch import cached, stage
from logtally.sources.store import FOLDERS_PER_MERGE, Store, Table, get_partitions
from logtally.sources.uploads import is_hidden, unpack_uploads


def _get_latest_states(record: DataFrame) -> DataFrame:
    return record.groupBy("file_id", "file_name", "delivered_at").agg(
        F.max("state").alias("state")
    )


# An upload's state is "current", "superseded", or "set_aside" if it could not be fully read. State changes are
# appended. The only transition is "current" to "superseded", so the latest state is also the lexicographic maximum.
UPLOADS = Table(
    "uploads",
    "file_id bigint, file_name string, delivered_at timestamp, state string",
    None,
    _get_latest_states,
)
LINES = Table.by_period(
    "file_lines", "file_id bigint, file_name string, line_number bigint, line string"
)


def ingest_uploads(store: Store, uploads: DataFrame) -> None:
    """Ingest non-hidden uploads that are not yet tracked, supporting out-of-order delivery.

    Loads are append-only: they write the lines of newly current uploads and the state changes. ``UPLOADS``
    determines which lines are current, so one commit replaces all lines of a file. Only the file names in this
    load are ranked.
    """
    visible = uploads.filter(~is_hidden())
    file_names = visible.select("file_name").distinct()
    stored_states = stage(
        _get_latest_states(
            join_unsalted(
                store.read_unsettled(UPLOADS), file_names, ["file_name"], "left_semi"
            )
        )
    )
    new_uploads = join_unsalted(
        visible, stored_states.select("file_id"), ["file_id"], "left_anti"
    )
    with store.loading(store.next_load("uploads")) as writer, cached(
        unpack_uploads(new_uploads)
    ) as unpacked:
        states = _with_new_states(stored_states, new_uploads, unpacked)
        changes = stage(states.filter(~col("state").eqNullSafe(col("old_state"))))
        incoming = changes.filter(col("state") == "current").select(
            "file_id", "file_name", _delivery_period(store)
        )
        writer.append(
            LINES,
            join_lookup(
                unpacked.dropna(subset="line").drop("digest"), incoming, ["file_id"]
            ),
        )
        writer.append(UPLOADS, changes)
    for table in writer.written:
        store.compact(table, FOLDERS_PER_MERGE)


def read_current_lines(store: Store) -> DataFrame:
    """Read the lines of the latest readable upload of each file name."""
    current_ids = (
        store.read(UPLOADS).filter(col("state") == "current").select("file_id")
    )
    return store.read(LINES).join(current_ids, "file_id", "left_semi")


def drop_superseded_lines(store: Store) -> None:
    """Remove superseded lines by rewriting the affected partitions. Run this periodically as maintenance."""
    superseded = stage(
        store.read(UPLOADS).filter(col("state") == "superseded").select("file_id")
    )
    partitions = get_partitions(
        LINES,
        store.read(LINES)
        .select("file_id", "period")
        .distinct()
        .join(superseded, "file_id"),
    )
    with store.loading(store.next_load("upkeep")) as writer:
        writer.replace(
            LINES,
            store.read(LINES, partitions).join(superseded, "file_id", "left_anti"),
            partitions,
        )


def _delivery_period(store: Store) -> Column:
    return period_start(utc_date("delivered_at"), store.period).alias("period")


def _with_new_states(
    record: DataFrame, new_uploads: DataFrame, unpacked: DataFrame
) -> DataFrame:
    """Return existing and new uploads with their ``old_state``, if any, and their updated ``state``."""
    readable = unpacked.dropna(subset="digest").select(
        "file_id", lit(True).alias("is_readable")
    )
    incoming = new_uploads.select("file_id", "file_name", "delivered_at").join(
        readable, "file_id", "left"
    )
    existing = record.withColumn(
        "is_readable", col("state") != "set_aside"
    ).withColumnRenamed("state", "old_state")
    all_uploads = existing.unionByName(incoming, allowMissingColumns=True)
    order_by = [desc("delivered_at"), desc("file_id")]
    latest = top_per_group(
        all_uploads.filter("is_readable"), ["file_name"], order_by, 1, "place"
    )
    state = (
        when(col("place") == 1, "current")
        .when(col("is_readable"), "superseded")
        .otherwise("set_aside")
    )
    return all_uploads.join(
        latest.select("file_id", "place"), "file_id", "left"
    ).withColumn("state", state)


def summarize_current_files(store: Store) -> DataFrame:
    """Return the current upload of each file name, with its stored line count and total response bytes."""
    current_uploads = store.read(UPLOADS).filter(col("state") == "current")
    totals = (
        parse_log(store.read(LINES))
        .groupBy("file_id")
        .agg(count("*").alias("line_count"), sum_or_zero("bytes").alias("total_bytes"))
    )
    return (
        current_uploads.join(totals, "file_id", "left")
        .select("file_name", *totals.columns)
        .fillna(0)
    )
