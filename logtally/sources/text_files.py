"""Batch and streaming line readers for text files.

A path can be a file, a folder (read recursively) or a glob. Names that start with ``_`` or ``.``
are skipped, and compression is detected from the file extension. One leading byte order mark is stripped
from each file, invalid UTF-8 is replaced with U+FFFD, and LF, CR and CRLF are all line terminators.
A truncated or corrupt archive fails the job.
"""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8

from logtally.sources.file_tasks import verify_archives

_READ_OPTIONS = {"recursiveFileLookup": True, "ignoreCorruptFiles": False}
_VISIBLE_FILES_GLOB = "[!_.]*"
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# A file moved into a watched folder keeps its modification time and must not be skipped as too old.
_MAX_FILE_AGE = "36500d"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` into a ``line`` column, one row per line. Fails if the path does not exist."""
    text_df = spark.read.options(
        **_READ_OPTIONS, pathGlobFilter=_VISIBLE_FILES_GLOB
    ).text(path)
    bzip2_paths = [file for file in _listed_files(text_df) if file.endswith(".bz2")]
    if not bzip2_paths:
        return _to_utf8_lines(text_df)
    return _to_utf8_lines(text_df).union(
        _validate_bzip2_archives(spark.createDataFrame(pa.table({"path": bzip2_paths})))
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of the files at ``path``, processing each new file once."""
    options = {**_READ_OPTIONS, "maxFileAge": _MAX_FILE_AGE}
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    text_df = spark.readStream.options(
        **options, **rate_limit, pathGlobFilter=_VISIBLE_FILES_GLOB
    ).text(path)
    bzip2_reader = spark.readStream.options(
        **options, pathGlobFilter=f"{_VISIBLE_FILES_GLOB}.bz2"
    )
    return _to_utf8_lines(text_df).union(
        _validate_bzip2_archives(bzip2_reader.load(path, "binaryFile", _LISTING_SCHEMA))
    )


def _listed_files(df: DataFrame) -> list[str]:
    """Return the already listed input paths, fetched as one string since ``inputFiles`` makes Py4J calls per path."""
    uris = getattr(df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils").join(
        "\n", df._jdf.inputFiles()
    )
    return [unquote(uri) for uri in uris.split("\n")]


def _to_utf8_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(make_valid_utf8("value").alias("line"))


def _validate_bzip2_archives(archives_df: DataFrame) -> DataFrame:
    """Return an empty DataFrame that raises on evaluation if any bzip2 file is truncated or corrupt.

    Spark's reader splits bzip2 files by scanning for block markers. It skips data it does not recognise and
    would silently drop those lines. Its gzip reader already fails on corrupt input.
    """
    return archives_df.select("path").mapInArrow(verify_archives, "line string")
