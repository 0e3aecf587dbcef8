"""Incrementally updated results for the standard reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import StreamingQuery

from logtally.plans.reports.combined import (
    mask_unreported_measures,
    filter_top_k,
    aggregate_by_key,
)
from logtally.plans.reports.questions import Question
from logtally.session import unless_set
from logtally.sources.store import Store, Table, Writer
from logtally.streaming.sink import write_batches

REPORT_RESULTS = Table(
    "answers",
    "report string, report_key string, hits bigint, total_bytes decimal(38,0)",
)

# The state holds a total for every path and client ever seen, which is too large for the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def keep_answers_current(
    log: DataFrame,
    store: Store,
    questions: Sequence[Question],
    every: str | None = None,
) -> StreamingQuery:
    """Publish updated report results after every micro-batch.

    Spark's state store holds the totals for all keys and emits those that changed. Hit counts never decrease,
    so the new top-k is a subset of the previous top-k and the updated keys, and the cost per batch does not
    grow with key cardinality.
    """

    def write_batch(writer: Writer, updates_df: DataFrame) -> None:
        candidates_df = store.read(REPORT_RESULTS).unionByName(updates_df)
        latest_df = candidates_df.groupBy("report", "report_key").agg(
            F.max("hits").alias("hits"),
            max_by("total_bytes", "hits").alias("total_bytes"),
        )
        writer.replace(REPORT_RESULTS, filter_top_k(latest_df, questions))

    with unless_set(log.sparkSession, ROCKSDB_STATE_CONF):
        return write_batches(
            aggregate_by_key(log, questions),
            store,
            REPORT_RESULTS.name,
            write_batch,
            every,
            "update",
        )


def read_current_results(store: Store, questions: Sequence[Question]) -> DataFrame:
    """Read the report results as of the last committed micro-batch."""
    return mask_unreported_measures(store.read(REPORT_RESULTS), questions)
