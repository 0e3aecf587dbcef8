"""Approximate queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.estimates import single_pass, summaries
from logtally.sources.access_log import read_log
from logtally.sources.scratch import scratch_path
from logtally.sources.tables import read_repartitioned, read_table


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients per day, month and year by merging stored daily sketches."""
    sketch_dir = scratch_path(spark, "daily-clients")
    summaries.save_daily_clients(read_log(spark, data_dir), sketch_dir)
    return summaries.clients_per_period(spark, sketch_dir)


def approx_client_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hits for the watched IP addresses from a stored sketch of all clients."""
    sketch_dir = scratch_path(spark, "client-hits")
    summaries.save_client_hits(read_log(spark, data_dir), sketch_dir)
    return summaries.estimate_client_hits(
        read_table(spark, data_dir, "watched_clients"), sketch_dir
    )


def approx_heavy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths with at least 1% of a month's requests, using a fixed number of counters."""
    return single_pass.heavy_hitter_paths(read_log(spark, data_dir))


def approx_frequent_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent 6-grams in the text without counting the infrequent ones."""
    return single_pass.frequent_ngrams(
        read_repartitioned(spark, data_dir, "text_lines")
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of response size per day."""
    return single_pass.daily_size_quantiles(read_log(spark, data_dir))
