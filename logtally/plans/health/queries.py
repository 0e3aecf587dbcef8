"""Health jobs over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.health import resources, servers
from logtally.sources.access_log import read_log
from logtally.sources.tables import read_table


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing resources and the internal pages that still link to them."""
    return resources.broken_links(read_log(spark, data_dir))


def resource_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which resources were served or missing."""
    return resources.status_history(read_log(spark, data_dir))


def error_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily server errors and flag spikes relative to the previous four weeks."""
    return servers.error_spikes(read_log(spark, data_dir))


def collection_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's log collection latency and whether its clock runs ahead."""
    return servers.collection_delays(read_log(spark, data_dir))


def server_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's three longest collection gaps, during which totals may be undercounted."""
    return servers.longest_collection_gaps(read_table(spark, data_dir, "access_log"))
