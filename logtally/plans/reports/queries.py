"""Queries that run the standard reports on the tables in a data directory.

``logtally.cli`` runs the same reports on raw log files and writes out each result.
"""

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.reports import combined, questions
from logtally.sources.access_log import parse_log, read_log
from logtally.sources.scratch import scratch_path
from logtally.sources.tables import read_table
from logtally.sources.uploads import read_uploaded_lines


def _run_report(
    question: questions.Question, spark: SparkSession, data_dir: str
) -> DataFrame:
    return question.answer_lines(read_table(spark, data_dir, "access_log"))


def hits_for_path_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits on paths under the default prefix."""
    return _run_report(questions.hits_for_path_prefix(), spark, data_dir)


def hits_for_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log lines for each tracked client IP."""
    return _run_report(
        questions.hits_for_client(questions.TRACKED_CLIENTS), spark, data_dir
    )


def hits_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests per HTTP method."""
    return _run_report(questions.hits_by_method(), spark, data_dir)


def most_hit_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most requested path."""
    return _run_report(questions.most_hit_path(), spark, data_dir)


def most_active_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client with the most log lines."""
    return _run_report(questions.most_active_client(), spark, data_dir)


def hits_for_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 404 responses."""
    return _run_report(questions.hits_for_status(), spark, data_dir)


def bytes_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the bytes served on the default date."""
    return _run_report(questions.bytes_on_date(), spark, data_dir)


def top_clients_with_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three clients by hits and the bytes served to each."""
    return _run_report(questions.top_clients_with_bytes(), spark, data_dir)


def bytes_on_date_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the bytes served with status 200 on the report's default date."""
    return _run_report(questions.bytes_on_date_with_status(), spark, data_dir)


def all_reports_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all nine reports in one pass over the uploaded files, write them and return the results."""
    log = parse_log(read_uploaded_lines(spark, data_dir))
    return combined.write_all_reports(
        log, questions.default_report_specs(), scratch_path(spark, "reports")
    )


def skipped_lines_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines skipped by each of the nine reports."""
    return combined.skipped_lines(
        read_log(spark, data_dir), questions.default_report_specs()
    )
