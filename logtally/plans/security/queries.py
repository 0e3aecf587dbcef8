"""Entry points for the security jobs. Each reads its input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.security import bursts, identities, scans
from logtally.sources.access_log import read_log


def client_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's peak request count over a sliding 60-second window."""
    return bursts.peak_rates(read_log(spark, data_dir))


def logins_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins preceded by five or more failed attempts within ten minutes."""
    return bursts.logins_after_failures(read_log(spark, data_dir))


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client IPs that are connected through shared user accounts."""
    return identities.identity_groups(read_log(spark, data_dir))


def scan_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster scanners by the Jaccard similarity of their sets of 404 resources."""
    return scans.scan_campaigns(read_log(spark, data_dir))


def not_found_path_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the character 4-grams of paths for which most requests return 404."""
    return scans.not_found_ngrams(read_log(spark, data_dir))
