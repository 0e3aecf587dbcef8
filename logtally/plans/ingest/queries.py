"""Ingestion jobs over the tables in a data directory. Output is written to the shared scratch directory."""

import warnings
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logtally.functions.log_fields import COMBINED_FIELDS, COMMON_FIELDS
from logtally.plans.ingest import (
    audit,
    client_days,
    day_table,
    file_lines,
    quarantine,
    repair,
    retention,
    salvage,
    sampling,
    sharing,
)
from logtally.plans.reports.questions import DEFAULT_DAY
from logtally.sources.access_log import read_log
from logtally.sources.backfill import create_scratch_store, split_into_loads
from logtally.sources.filesystem import FileSystem
from logtally.sources.reports import write_report
from logtally.sources.scratch import scratch_path, stage
from logtally.sources.store import Load
from logtally.sources.tables import read_repartitioned, read_table
from logtally.sources.uploads import (
    archive_extension,
    export_uploads,
    exported_path,
    read_uploaded_lines,
)

RETENTION_CUTOFF = date(2021, 11, 1)

# Session config key for the pseudonymization secret. Spark redacts configs with "secret" in the key from its logs.
ALIAS_SECRET_SETTING = "spark.logtally.aliases.secret"


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all non-hidden uploads, plain or compressed."""
    return read_uploaded_lines(spark, data_dir)


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into Common Log Format fields."""
    return read_log(spark, data_dir).select(
        "line_id", "server_name", "collected_at", *COMMON_FIELDS
    )


def parse_combined_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's user, timestamp, protocol, resource, query string, referrer and user agent."""
    return read_log(spark, data_dir).select("line_id", *COMBINED_FIELDS)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and malformed lines separately, and return the malformed ones with their failure reasons."""
    _, quarantined = quarantine.split_log(
        read_log(spark, data_dir), scratch_path(spark, "validated")
    )
    return quarantined.select("line_id", "reason", "line")


def repair_damaged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that can be recovered from corrupt lines."""
    return repair.repair_lines(read_table(spark, data_dir, "access_log"))


def load_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, reload one day and summarize each date partition."""
    store = create_scratch_store(spark)
    lines = read_table(spark, data_dir, "access_log")
    day_table.append_lines(store, Load("access_log"), lines)
    day_table.overwrite_day(store, DEFAULT_DAY, lines)
    return day_table.summarize_stored_days(store)


def upsert_daily_client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily client totals incrementally, replaying the last load to simulate a duplicate delivery."""
    store = create_scratch_store(spark)
    loads = split_into_loads(read_log(spark, data_dir), "collected_at")
    for load, log in loads + loads[-1:]:
        client_days.upsert_client_totals(store, load, log)
    return store.read(client_days.DAILY_CLIENT_TOTALS).drop("period")


def reload_replaced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads in delivery order and summarize the latest readable upload of each file name."""
    store = create_scratch_store(spark)
    for _, uploads in split_into_loads(
        read_table(spark, data_dir, "log_files"), "delivered_at"
    ):
        file_lines.ingest_uploads(store, uploads)
    return file_lines.summarize_current_files(store)


def audit_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hidden, corrupt and duplicate uploads, and report each upload's date range."""
    return audit.audit_uploads(read_repartitioned(spark, data_dir, "log_files"))


def sample_log_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines for a 10% sample of clients and write them as text log files."""
    sample = stage(
        sampling.sample_clients(read_log(spark, data_dir)).select(
            "line_id", "client_ip", "line"
        )
    )
    write_report(sample.select("line"), scratch_path(spark, "sample"))
    return sample


def retire_old_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log, applying retention after each load, and count retained and expired lines per day and status."""
    store = create_scratch_store(spark)
    for load, log in split_into_loads(read_log(spark, data_dir), "collected_at"):
        retention.add_lines(store, load, log)
        retention.roll_up_expired_lines(store, RETENTION_CUTOFF)
    return retention.daily_totals(store)


def salvage_damaged_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover complete lines from corrupt archives, including hidden ones, and also write them as text files."""
    archives = read_repartitioned(spark, data_dir, "log_files").filter(
        archive_extension() != ""
    )
    export_dir = scratch_path(spark, "log-files")
    export_uploads(archives, export_dir)
    files = archives.select("file_id", exported_path(spark, export_dir).alias("path"))
    return salvage.salvage_archives(files, scratch_path(spark, "salvaged"))


def export_shareable_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pseudonymized valid lines and export them as text files, along with the withheld row count."""
    secret = spark.conf.get(ALIAS_SECRET_SETTING, "")
    output_dir = scratch_path(spark, "shareable")
    if not secret:
        warnings.warn(
            f"{ALIAS_SECRET_SETTING} is not set, so the aliases can be reversed: do not share this export"
        )
    exported, num_withheld = sharing.export_log(
        read_log(spark, data_dir), output_dir, secret.encode() or b"trial run"
    )
    FileSystem(spark, output_dir).write_text(
        f"{output_dir}/_WITHHELD", f"{num_withheld}\n"
    )
    return exported
