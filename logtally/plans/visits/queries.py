"""Entry points that run the visit jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.visits import attribution, journeys, navigation, sessions
from logtally.sources.access_log import read_log


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests, splitting on inactivity gaps longer than 30 minutes."""
    return sessions.client_sessions(read_log(spark, data_dir))


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries, exits, bounces and mean time on page for each page."""
    return journeys.entries_and_exits(read_log(spark, data_dir))


def frequent_page_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-page sequences that recur in visits."""
    return journeys.frequent_page_sequences(read_log(spark, data_dir))


def pages_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page, return the five pages that the most clients viewed shortly before or after it."""
    return journeys.related_pages(read_log(spark, data_dir))


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits per month that reach each funnel stage: shop, cart, checkout and completed order."""
    return journeys.funnel(read_log(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each page over the links that visitors followed."""
    return navigation.page_importance(read_log(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of clicks from the home page to each page, or null if it is unreachable."""
    return navigation.click_depth(read_log(spark, data_dir))


def checkout_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-touch, last-touch and linear checkout attribution per external referrer, with a 30-day lookback."""
    return attribution.attribute_checkouts(read_log(spark, data_dir))
