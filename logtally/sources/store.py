"""Incrementally loaded Parquet tables with atomic commits.

A load writes its rows to new folders and then publishes one small commit file, which lists the active
folders of every partition and the loads committed so far. Loads are therefore atomic across all tables
in the store, replayed loads are detected, and an interrupted load leaves the tables unchanged.

Files are immutable. A writer deletes only folders that it wrote itself, once they have been replaced and
the retention period has passed. A store supports one writer at a time.
"""

import copy
import json
import time
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    unix_micros,
)
from pyspark.sql.types import StructType

from logtally.session import limit_listing_parallelism
from logtally.sources.filesystem import FileSystem
from logtally.sources.scratch import cached

# Spark's folder name for the partition of null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Lines arrive weeks late, so every load spans several weeks. Finer partitions would add files for little gain.
DEFAULT_PERIOD = "week"

# Number of small folders that may accumulate in a partition before jobs compact it.
FOLDERS_PER_MERGE = 8

# Repeated in a folder's name once for each time its rows have been compacted.
_COMPACTION_MARKER = "m"


class Table(NamedTuple):
    """A table definition. Partition values must be path-safe: dates, numbers or simple words.

    A table may be stored as an append-only changelog. ``settle`` then reduces any subset of its rows to a
    smaller, equivalent set.
    """

    name: str
    schema: str
    partition_by: str | None = None
    settle: Callable[[DataFrame], DataFrame] = lambda df: df

    @classmethod
    def by_period(cls, name: str, schema: str) -> "Table":
        """Define a table partitioned by an extra ``period`` column, the start date of each row's calendar period."""
        return cls(name, f"{schema}, period date", "period")


class Load(NamedTuple):
    """Identifies a batch of rows. Load numbers must increase within each source."""

    source: str
    number: int = 0


def get_partitions(table: Table, df: DataFrame) -> set[str]:
    """Return the distinct values of the table's partition column in ``df``."""
    values = df.select(col(table.partition_by).cast("string")).distinct().collect()
    return {NULL_PARTITION if value is None else value for (value,) in values}


class Store:
    """A folder of tables that are committed together atomically.

    ``period`` is the granularity of the calendar partitions that jobs use for their tables. It is fixed by
    the first load, so reopening a store keeps its original value. Replaced folders are retained for
    ``retention_seconds`` so that in-flight reads can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: str = DEFAULT_PERIOD,
        retention_seconds: int = 86_400,
    ):
        self.spark = spark
        self.files = FileSystem(spark, folder)
        self.folder = self.files.qualify(folder)
        self._commit = {"version": 0, "period": period, "loads": {}, "tables": {}}
        self._retention_seconds = retention_seconds
        # Maps each folder committed by this instance to the time it became unreferenced, or None while it is active.
        self._own_folders: dict[str, float | None] = {}

    @property
    def period(self) -> str:
        return self._latest()["period"]

    def next_load(self, source: str) -> Load:
        """Return the load that follows the last one committed for ``source``."""
        return Load(source, self._latest()["loads"].get(source, -1) + 1)

    def has(self, load: Load) -> bool:
        return load.number < self.next_load(load.source).number

    def partitions(self, table: Table) -> set[str]:
        return set(self._folders(table))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or the given partitions, as of the latest commit."""
        return table.settle(self.read_unsettled(table, partitions))

    def read_together(self, *tables: Table) -> list[DataFrame]:
        """Read several tables in full from one consistent snapshot."""
        snapshot = self._latest()["tables"]
        folder_lists = (
            [*chain(*snapshot.get(table.name, {}).values())] for table in tables
        )
        return [
            table.settle(self.read_folders(table, folders))
            for table, folders in zip(tables, folder_lists)
        ]

    def read_unsettled(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the raw rows, so that callers can filter by key before applying ``settle``."""
        selected = (
            folders
            for name, folders in self._folders(table).items()
            if partitions is None or name in partitions
        )
        return self.read_folders(table, [*chain(*selected)])

    def read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        base_path = f"{self.folder}/{table.name}"
        schema = StructType.fromDDL(table.schema)
        if not folders:
            return self.spark.range(0).limit(0).to(schema)
        with limit_listing_parallelism(self.spark):
            reader = self.spark.read.schema(schema).option("basePath", base_path)
            return reader.parquet(
                *(f"{base_path}/{folder}" for folder in folders)
            ).select(*schema.names)

    @contextmanager
    def unseen(
        self, table: Table, df: DataFrame, key_col: str, ts_col: str | None = None
    ) -> Iterator[DataFrame]:
        """Yield the deduplicated rows of ``df`` whose integer ``key_col`` is not yet in the table.

        Rows that share a key must be exact duplicates. The lookup can therefore be limited to the incoming
        partitions and their ranges of ``key_col`` and the timestamp column ``ts_col``, which lets Parquet
        predicate pushdown skip data from earlier loads.
        """
        predicates = [
            format_string(
                f"{key_col} BETWEEN %s AND %s", F.min(key_col), F.max(key_col)
            )
        ]
        if ts_col:
            bounds = unix_micros(F.min(ts_col)), unix_micros(F.max(ts_col))
            predicates.append(
                format_string(
                    f"{ts_col} BETWEEN timestamp_micros(%s) AND timestamp_micros(%s)",
                    *bounds,
                )
            )
        partition = coalesce(
            col(table.partition_by).cast("string"), lit(NULL_PARTITION)
        )
        with cached(df.distinct()) as deduplicated_df:
            partition_filters = dict(
                deduplicated_df.groupBy(partition)
                .agg(concat_ws(" AND ", *predicates))
                .collect()
            )
            existing_df = self.read(table, partition_filters).filter(
                " OR ".join(partition_filters.values()) or "false"
            )
            yield deduplicated_df.join(
                existing_df.select(key_col), key_col, "left_anti"
            )

    @contextmanager
    def loading(self, load: Load) -> Iterator["Writer"]:
        """Stage the writes of a load and commit them atomically if the block succeeds."""
        if self.has(load):
            raise ValueError(f"{load} is already in {self.folder}")
        commit = copy.deepcopy(self._latest())
        commit["version"] += 1
        commit["loads"][load.source] = load.number
        writer = Writer(self, commit["version"], commit["tables"])
        yield writer
        temp_path = f"{self.folder}/_commits/.draft-{uuid4().hex}"
        self.files.write_text(temp_path, json.dumps(commit))
        self.files.publish(temp_path, self._commit_path(commit["version"]))
        self._commit = commit
        self._own_folders |= dict.fromkeys(writer.new_folders)
        self._expire()

    def compact(self, table: Table, fan_in: int = 2) -> None:
        """Merge folders into one wherever a partition has at least ``fan_in`` of them at the same compaction level.

        After n loads, a partition has at most ``fan_in * log n`` folders and a row has been rewritten ``log n`` times.
        """
        while candidates := _compaction_candidates(self._folders(table), fan_in):
            with self.loading(self.next_load("compaction")) as writer:
                writer.merge_folders(table, candidates)

    def unused_folders(self, table: Table) -> list[str]:
        """List the unreferenced folders left by overwritten partitions and interrupted loads."""
        base_path = f"{self.folder}/{table.name}"
        folders = self.files.names(base_path) if self.files.exists(base_path) else []
        if table.partition_by:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self.files.names(f"{base_path}/{parent}")
            ]
        return sorted(
            f"{base_path}/{folder}"
            for folder in set(folders).difference(*self._folders(table).values())
        )

    def _expire(self) -> None:
        now = time.monotonic()
        tables = self._commit["tables"]
        active = {
            f"{name}/{folder}"
            for name in tables
            for folders in tables[name].values()
            for folder in folders
        }
        for folder in self._own_folders.keys() - active:
            self._own_folders[folder] = self._own_folders[folder] or now
            if now - self._own_folders[folder] >= self._retention_seconds:
                self.files.remove(f"{self.folder}/{folder}")
                del self._own_folders[folder]

    def _folders(self, table: Table) -> dict[str, list[str]]:
        return self._latest()["tables"].get(table.name, {})

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:010}.json"

    def _latest(self) -> dict:
        """Return the latest commit. Versions are contiguous, so an exponential search avoids listing them all."""
        commit = self._commit
        version, step = commit["version"], 1
        while step:
            if self.files.exists(self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != commit["version"]:
            self._commit = commit = json.loads(
                self.files.read_text(self._commit_path(version))
            )
        return commit


class Writer:
    """Stages the writes of one load. They are not visible to readers until the load is committed."""

    def __init__(
        self, store: Store, version: int, tables: dict[str, dict[str, list[str]]]
    ):
        self.store = store
        self._version = version
        self._tables = tables
        self.written: set[Table] = set()
        self.new_folders: list[str] = []

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self.replace(table, df, partitions=())

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the given partitions, or by default the whole table, with ``df``."""
        current = self._tables.setdefault(table.name, {})
        for partition in list(current) if partitions is None else partitions:
            current.pop(partition, None)
        self._write(table, df, merges=0)

    def merge_folders(self, table: Table, folders: set[str]) -> None:
        """Compact the given folders, applying ``settle`` to their rows."""
        current = self._tables[table.name]
        remaining = {
            partition: [path for path in paths if path not in folders]
            for partition, paths in current.items()
        }
        self._tables[table.name] = {
            partition: paths for partition, paths in remaining.items() if paths
        }
        self._write(
            table,
            table.settle(self.store.read_folders(table, folders)),
            max(map(_compaction_level, folders)) + 1,
        )

    def merge(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        agg_exprs: Sequence[Column],
    ) -> None:
        """Upsert ``df`` by ``keys``, combining incoming and existing rows with ``agg_exprs``.

        Only the partitions present in ``df`` are read and rewritten.
        """
        if not table.partition_by:
            self.replace(
                table,
                self.store.read(table).unionByName(df).groupBy(*keys).agg(*agg_exprs),
            )
            return
        with cached(df):
            affected_partitions = get_partitions(table, df)
            combined_df = self.store.read(table, affected_partitions).unionByName(df)
            self.replace(
                table,
                combined_df.groupBy(table.partition_by, *keys).agg(*agg_exprs),
                affected_partitions,
            )

    def _write(self, table: Table, df: DataFrame, merges: int) -> None:
        folder = f"write={_COMPACTION_MARKER * merges}v{self._version}-{uuid4().hex}"
        path = f"{self.store.folder}/{table.name}/{folder}"
        schema = StructType.fromDDL(table.schema)
        df = df.select(*schema.names).to(schema)
        if table.partition_by:
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            df.hint("rebalance", table.partition_by).write.partitionBy(
                table.partition_by
            ).parquet(path)
            locations = {
                name.partition("=")[2]: f"{folder}/{name}"
                for name in self.store.files.names(path)
            }
        else:
            (df.hint("rebalance") if merges else df).write.parquet(path)
            locations = {"": folder}
        self.written.add(table)
        for partition, location in locations.items():
            self._tables[table.name].setdefault(partition, []).append(location)
            self.new_folders.append(f"{table.name}/{location}")


def _compaction_level(folder: str) -> int:
    return folder.partition("-")[0].count(_COMPACTION_MARKER)


def _compaction_candidates(partitions: dict[str, list[str]], fan_in: int) -> set[str]:
    """Return the folders in the lowest-level full tiers.

    A tier groups folders by partition and compaction level, and is full once it holds ``fan_in`` (at least two).
    """
    tiers = {
        folder: (partition, _compaction_level(folder))
        for partition, folders in partitions.items()
        for folder in folders
    }
    full_tiers = {
        tier
        for tier, count in Counter(tiers.values()).items()
        if count >= max(fan_in, 2)
    }
    min_level = min((level for _, level in full_tiers), default=None)
    return {
        folder
        for folder, tier in tiers.items()
        if tier in full_tiers and _compaction_level(folder) == min_level
    }
