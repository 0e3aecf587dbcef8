"""Scratch storage for intermediate results, kept in the cluster's shared directory to survive executor loss."""

import tempfile
import time
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from logtally.functions.measures import sum_or_zero
from logtally.session import get_shuffle_partitions, unless_set
from logtally.sources.filesystem import FileSystem
from logtally.sources.sizing import TableSize, estimate_row_bytes

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_OBSERVATION_SECONDS = 5

_run_folders: dict[str, str] = {}
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)
_staged_sizes: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str | None:
    """Return the configured shared directory. Falls back to the system temp directory only in local mode."""
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    return configured_dir or (f"file:{tempfile.gettempdir()}" if is_local else None)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path that does not exist yet, in this run's own part of the shared folder."""
    return (
        f"{_temporary_folder.get() or _get_run_folder(spark)}/{purpose}-{uuid4().hex}"
    )


def _get_run_folder(spark: SparkSession) -> str:
    shared_dir = get_shared_folder(spark)
    if shared_dir is None:
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    if shared_dir not in _run_folders:
        _run_folders[shared_dir] = FileSystem(spark, shared_dir).new_folder(shared_dir)
    return _run_folders[shared_dir]


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's staged results to a temporary directory that is deleted on exit.

    Jobs return DataFrames that read these results, so save or collect them inside the ``with`` block.
    """
    shared_dir = get_shared_folder(spark)
    if shared_dir is None:
        yield
        return
    with FileSystem(spark, shared_dir).temporary_folder(shared_dir) as temp_dir:
        token = _temporary_folder.set(temp_dir)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory and return a DataFrame that reads it back.

    This truncates lineage, lets several steps reuse a result without rescanning the input, and records its
    size for :func:`staged_size`. An already staged DataFrame is returned unchanged.
    """
    if rows in _staged_sizes:
        return rows
    spark = rows.sparkSession
    path = scratch_path(spark, "stage")
    observation = Observation()
    metrics = (
        count("*").alias("rows"),
        sum_or_zero(estimate_row_bytes(rows.schema)).alias("bytes"),
    )
    rows.observe(observation, *metrics).write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _staged_sizes[table] = (
        TableSize(**observation.get)
        if _wait_for_observation(observation)
        else TableSize(*table.agg(*metrics).first())
    )
    return table


def _wait_for_observation(observation: Observation) -> bool:
    """Return whether observed metrics arrive before the timeout. Spark may drop their event under heavy load."""
    deadline = time.monotonic() + _OBSERVATION_SECONDS
    future = observation._jo.future()
    while time.monotonic() < deadline:
        if future.isCompleted():
            return True
        time.sleep(0.001)
    return False


def staged_size(table: DataFrame) -> TableSize:
    """Return the size of a table from :func:`stage`. It was recorded during the write, so this runs no Spark job."""
    return _staged_sizes[table]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lost partitions are recomputed from their lineage."""
    # Without this, AQE cannot coalesce the small shuffle partitions of a cached plan.
    with unless_set(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def cached_by_key(
    rows: DataFrame, keys: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    """Repartition ``rows`` by ``keys`` and cache until exit, so joins on ``keys`` shuffle only the other side."""
    return cached(rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys))
