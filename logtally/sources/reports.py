"""Report I/O. A report is a directory of UTF-8 TSV files without header, quoting or escaping."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
)

from logtally.operators.joins import join_unsalted
from logtally.operators.ordering import with_running_sum
from logtally.sources.filesystem import FileSystem
from logtally.sources.scratch import stage

LINES_PER_FILE = 500_000


def check_output_unused(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if the output directory already exists, so that the job fails fast."""
    if FileSystem(spark, folder).exists(folder):
        raise FileExistsError(f"output folder {folder} already exists")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a ``_SUCCESS`` marker."""
    return FileSystem(spark, folder).exists(f"{folder}/_SUCCESS")


@contextmanager
def new_output(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden temporary path to write to, and rename it to ``folder`` on success.

    An existing directory is never modified, and an interrupted run leaves nothing at the final path.
    """
    check_output_unused(spark, folder)
    filesystem = FileSystem(spark, folder)
    parent_dir, name = posixpath.split(filesystem.qualify(folder))
    temp_path = f"{parent_dir}/.{name}-draft-{uuid4().hex}"
    yield temp_path
    filesystem.publish(temp_path, folder)


def write_report(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` to a new directory. Any sort order is preserved across files in file name order.

    Nulls are written as empty fields.
    """
    fields = (coalesce(rows[name].cast("string"), lit("")) for name in rows.columns)
    with new_output(rows.sparkSession, folder) as temp_path:
        rows.select(concat_ws("\t", *fields)).write.option(
            "maxRecordsPerFile", LINES_PER_FILE
        ).text(temp_path)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read a completed report as ``line_number`` and ``line``, numbered from 1 across files in file name order."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"{folder} holds no finished report")
    # Read whole files, which are of bounded length, because the line reader would drop a key's leading U+FEFF.
    files = spark.read.text(folder, wholetext=True).select(
        col("_metadata.file_name").alias("file"), "value"
    )
    line_count = octet_length("value") - octet_length(replace("value", lit("\n")))
    cumulative_counts = with_running_sum(
        stage(files.select("file", line_count.alias("size"))), ["file"], "size"
    )
    first_line_numbers = cumulative_counts.select(
        "file", (col("running_sum") - col("size") + 1).alias("first_number")
    )
    exploded_lines = posexplode(regexp_extract_all("value", lit("([^\n]*)\n")))
    lines = join_unsalted(files, first_line_numbers, ["file"]).select(
        "first_number", exploded_lines
    )
    return lines.select(
        (col("first_number") + col("pos")).alias("line_number"),
        col("col").alias("line"),
    )
