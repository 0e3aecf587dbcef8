"""Helpers for replaying a stored table in batches to backfill incremental and streaming jobs."""

from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from logtally.sources.filesystem import FileSystem
from logtally.sources.scratch import scratch_path
from logtally.sources.store import DEFAULT_PERIOD, Load, Store
from logtally.sources.tables import SCHEMAS, read_table, table_path

DEFAULT_NUM_BATCHES = 3

_EPOCH_CONVERTERS = {
    "timestamp": (unix_micros, timestamp_micros),
    "date": (unix_date, date_from_unix_date),
}


def create_scratch_store(spark: SparkSession, period: str = DEFAULT_PERIOD) -> Store:
    """Create an empty store in the shared directory for a single job run."""
    return Store(spark, scratch_path(spark, "store"), period)


def split_into_loads(
    df: DataFrame, arrival_column: str, num_loads: int = DEFAULT_NUM_BATCHES
) -> list[tuple[Load, DataFrame]]:
    """Split ``df`` into loads covering equal ranges of ``arrival_column``, a non-null date or timestamp column.

    The split is deterministic, so an interrupted backfill can safely be restarted as long as the table
    has not changed.
    """
    to_epoch, from_epoch = _EPOCH_CONVERTERS[dict(df.dtypes)[arrival_column]]
    min_epoch, max_epoch = df.agg(
        to_epoch(F.min(arrival_column)), to_epoch(F.max(arrival_column))
    ).first()
    if min_epoch is None:
        return []
    boundaries = [
        min_epoch + (max_epoch + 1 - min_epoch) * part // num_loads
        for part in range(num_loads + 1)
    ]
    return [
        (
            Load(f"{arrival_column} {start} to {end}, part {part}"),
            df.filter(
                col(arrival_column).between(
                    from_epoch(lit(start)), from_epoch(lit(end - 1))
                )
            ),
        )
        for part, (start, end) in enumerate(pairwise(boundaries), 1)
    ]


def files_per_batch(file_count: int, min_batches: int = DEFAULT_NUM_BATCHES) -> int:
    """Return a per-batch file limit that yields at least ``min_batches`` batches, given enough files."""
    batch_size = ceil(file_count / min_batches)
    return max(
        (
            batch_size
            if batch_size * (min_batches - 1) < file_count
            else file_count // min_batches
        ),
        1,
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    min_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Read a table as a stream of ``min_batches`` or slightly more micro-batches.

    A table with enough files is streamed in place. Otherwise it is first copied to scratch as smaller files.
    """
    df = read_table(spark, data_dir, table_name)
    path = table_path(data_dir, table_name)
    file_count = len(df.inputFiles())
    if file_count < min_batches:
        path = scratch_path(spark, table_name)
        rows_per_file = ceil(
            df.count() / (min_batches * spark.sparkContext.defaultParallelism)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        file_count = len(FileSystem(spark, path).names(path))
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.option(
        "maxFilesPerTrigger", files_per_batch(file_count, min_batches)
    ).parquet(path)
