"""Exactly-once sink that writes a stream's micro-batches to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logtally.sources.scratch import temporary_scratch
from logtally.sources.store import FOLDERS_PER_MERGE, Load, Store, Writer


def write_batches(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[Writer, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that commits each micro-batch to the store as one load.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without it, the query processes all available data
    and stops. The checkpoint is kept in the store, so a restarted job resumes where it left off. If it failed
    between the store's commit and Spark's, the replayed batch is detected by its ID. The small folders that
    batches append are compacted as they accumulate.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        expected_id = store.next_load(name).number
        if batch_id == expected_id:
            with temporary_scratch(store.spark), store.loading(
                Load(name, batch_id)
            ) as writer:
                write_batch(writer, batch_df)
            for table in writer.written:
                store.compact(table, FOLDERS_PER_MERGE)
        elif batch_id == expected_id - 1:
            # Consume the replayed batch, because Spark only saves its own state for rows that are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the checkpoint of {name} is at batch {batch_id}, but its store expects {expected_id}"
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.folder}/_checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
