"""Data quality audit of uploaded log files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from logtally.operators.joins import with_group_totals
from logtally.sources.access_log import parse_log
from logtally.sources.uploads import is_hidden, unpack_uploads


def audit_uploads(uploads: DataFrame) -> DataFrame:
    """Report each upload's hidden and damaged flags, line count, date range and the first upload it duplicates.

    Files are duplicates if they have the same lines in the same order, regardless of name, compression and
    line endings. They are compared by SHA-256 digest to avoid shuffling their contents.
    """
    file_stats = (
        parse_log(unpack_uploads(uploads))
        .groupBy("file_id")
        .agg(
            F.max("digest").alias("digest"),
            count("line").alias("line_count"),
            F.min("log_date").alias("first_date"),
            F.max("log_date").alias("last_date"),
        )
    )
    file_stats = with_group_totals(
        file_stats, ["digest"], F.min("file_id").alias("original")
    )
    is_intact = col("digest").isNotNull()
    is_duplicate = (
        is_intact & (col("line_count") > 0) & (col("original") != col("file_id"))
    )
    return uploads.join(file_stats, "file_id").select(
        "file_id",
        is_hidden().alias("is_hidden"),
        (~is_intact).alias("is_damaged"),
        *(
            when(is_intact, col(name)).alias(name)
            for name in ("line_count", "first_date", "last_date")
        ),
        when(is_duplicate, col("original")).alias("copy_of"),
    )
