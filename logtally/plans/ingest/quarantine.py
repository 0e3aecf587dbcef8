"""Log format validation and quarantine of malformed lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from logtally.functions.log_fields import COMBINED_FIELDS, COMMON_FIELDS
from logtally.session import unless_set
from logtally.sources.filesystem import FileSystem
from logtally.sources.reports import new_output

# Spark sorts each task's rows by output partition unless the open writer limit exceeds the partition count (two here).
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def first_failed_check() -> Column:
    """Return the name of the first check a parsed line fails, or null. Extra trailing fields are allowed."""
    checks = {
        "blank": col("line").rlike(r"[^\x00-\x20]"),
        "no_client": col("client_ip") != "",
        "bad_time": col("request_time").isNotNull(),
        "bad_request": (col("method") != "") & (col("path") != ""),
        "bad_status": col("status").rlike(r"^[1-5]\d\d\z"),
        "bad_size": (col("bytes_raw") == "-") | (col("bytes") >= 0),
    }
    return coalesce(
        *(
            when(~condition.eqNullSafe(True), reason)
            for reason, condition in checks.items()
        )
    )


def split_log(log: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid and quarantined rows in one pass, then read both back and return them.

    Under ``output_dir``, the ``state=clean`` partition is a typed table, and ``state=quarantine`` holds each raw
    malformed line with its ``reason``. The output is published only if its row count matches the input.
    """
    spark = log.sparkSession
    parsed_fields = (*COMMON_FIELDS, *COMBINED_FIELDS)
    is_valid = col("reason").isNull()
    validated = log.withColumn("reason", first_failed_check()).withColumns(
        {
            "line": when(~is_valid, col("line")),
            "state": when(is_valid, "clean").otherwise("quarantine"),
        }
    )
    with new_output(spark, output_dir) as staging_dir:
        with unless_set(spark, _CONCURRENT_WRITER_CONF):
            validated.write.partitionBy("state").parquet(staging_dir)
        partition_paths = [
            f"{staging_dir}/{name}"
            for name in FileSystem(spark, staging_dir).names(staging_dir)
        ]
        input_count = log.count()
        output_count = (
            spark.read.schema(validated.schema).parquet(*partition_paths).count()
        )
        if input_count != output_count:
            raise RuntimeError(
                f"{input_count} lines were read, but {output_count} clean and bad rows were written"
            )
    stored = spark.read.schema(validated.schema).parquet(output_dir)
    return (
        stored.filter(col("state") == "clean").drop("state", "reason", "line"),
        stored.filter(col("state") == "quarantine").drop("state", *parsed_fields),
    )
