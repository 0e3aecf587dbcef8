"""Recover intact lines from truncated or corrupt archives."""

from pyspark.sql import DataFrame

from logtally.sources.file_tasks import salvage_files
from logtally.sources.reports import check_output_unused, write_report
from logtally.sources.scratch import stage
from logtally.sources.uploads import extract_numbered_lines


def salvage_archives(files: DataFrame, output_dir: str) -> DataFrame:
    """Write each archive's complete lines before the point of corruption to a new directory.

    Takes a ``file_id`` and ``path`` per archive, and returns ``file_id``, ``line_number`` and ``line``. All members
    before the first corrupt one are recovered, as is the start of a member that is only truncated. A corrupt archive
    with no recoverable lines yields one row with line number 0 and a null line, and an intact archive yields no rows.
    The input files are not modified.
    """
    check_output_unused(files.sparkSession, output_dir)
    recovered = stage(
        extract_numbered_lines(files.select("file_id", "path"), salvage_files)
        .drop("digest")
        .fillna(0)
    )
    write_report(recovered.dropna(subset="line").select("line"), output_dir)
    return recovered
