"""Uploaded log files, stored one per table row as ``file_id``, ``file_name`` and ``content``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract,
    split,
    when,
    xxhash64,
)

from logtally.sources.file_tasks import unpack_files, write_files
from logtally.sources.filesystem import FileSystem
from logtally.sources.scratch import scratch_path
from logtally.sources.tables import read_table
from logtally.sources.text_files import read_lines


def is_hidden() -> Column:
    """Return whether the file name marks an upload as hidden, as it does for incomplete uploads."""
    return col("file_name").startswith("_") | col("file_name").startswith(".")


def archive_extension() -> Column:
    """Return the upload's compression extension, or an empty string if it has none."""
    return regexp_extract("file_name", r"\.(?:gz|bz2)\z", 0)


def export_uploads(uploads_df: DataFrame, output_dir: str) -> int:
    """Write each upload to a file under a new ``output_dir`` from the executors, and return the file count.

    Upload names are untrusted and not unique, so files are named by ID. Only the parts of the original name
    that affect reading are preserved: the hidden-file marker and the compression extension.
    """
    spark = uploads_df.sparkSession
    fs = FileSystem(spark, output_dir)
    if fs.exists(output_dir):
        raise FileExistsError(f"{output_dir} already exists")
    fs.make_folder(output_dir)
    files_df = uploads_df.select(
        exported_path(spark, output_dir).alias("path"), "content"
    )
    return files_df.mapInArrow(write_files, "path string").count()


def exported_path(spark: SparkSession, output_dir: str) -> Column:
    """Return the path that :func:`export_uploads` writes an upload to."""
    return format_string(
        "%s/%d/%s%d.log%s",
        lit(FileSystem(spark, output_dir).qualify(output_dir)),
        pmod(xxhash64("file_id"), lit(spark.sparkContext.defaultParallelism)),
        when(is_hidden(), "_").otherwise(""),
        "file_id",
        archive_extension(),
    )


def read_uploaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ``log_files`` table to files in the shared scratch directory and read their lines."""
    export_dir = scratch_path(spark, "log-files")
    export_uploads(read_table(spark, data_dir, "log_files"), export_dir)
    return read_lines(spark, export_dir)


def unpack_uploads(uploads_df: DataFrame) -> DataFrame:
    """Extract the lines of each upload, for jobs that must tolerate corrupt archives.

    Each line becomes a row of ``file_id``, ``line_number`` and ``line``. Every file also gets one row with a
    null ``line``, whose ``digest`` is a hash of its sequence of lines. A null digest in that row means the file
    could not be fully read and its lines are incomplete.
    """
    return extract_numbered_lines(
        uploads_df.select("file_id", "file_name", "content"), unpack_files
    )


def extract_numbered_lines(files_df: DataFrame, read_blocks: Callable) -> DataFrame:
    """Convert files to text blocks with ``read_blocks`` and split the blocks into numbered lines."""
    blocks_df = files_df.mapInArrow(
        read_blocks, "file_id bigint, lines_before bigint, text string, digest binary"
    )
    lines_df = blocks_df.select(
        "*", posexplode_outer(split("text", "\n")).alias("offset", "line")
    )
    line_number = col("lines_before") + col("offset") + 1
    return lines_df.select(
        "file_id", line_number.alias("line_number"), "line", "digest"
    )
