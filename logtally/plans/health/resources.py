"""Broken links and resource availability history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, create_map, lag, lit, when

from logtally.functions.measures import sums
from logtally.operators.joins import join_lookup
from logtally.sources.access_log import filter_not_null
from logtally.sources.scratch import stage


def _filter_served_or_missing(log: DataFrame, *required_cols: str) -> DataFrame:
    """Keep 200 and 404 rows with a non-null resource and ``required_cols``, adding an ``is_served`` flag."""
    is_served = create_map(lit("200"), lit(True), lit("404"), lit(False))[col("status")]
    return filter_not_null(
        log.withColumn("is_served", is_served), "is_served", "resource", *required_cols
    )


def broken_links(log: DataFrame) -> DataFrame:
    """Count 404s per resource and internal referring page, and flag whether the resource was ever served."""
    referring_page = when(~col("is_served"), col("referring_page")).alias(
        "referring_page"
    )
    totals = stage(
        _filter_served_or_missing(log)
        .groupBy("resource", referring_page, "is_served")
        .agg(
            count("*").alias("hits"),
            F.min("log_date").alias("first_date"),
            F.max("log_date").alias("last_date"),
        )
    )
    missing = totals.filter(~col("is_served")).drop("is_served")
    served = totals.filter("is_served").select(
        "resource", col("is_served").alias("ever_served")
    )
    return join_lookup(missing, served, ["resource"], "left").fillna(
        {"ever_served": False}
    )


def status_history(log: DataFrame) -> DataFrame:
    """Return the alternating served and missing periods of each resource whose state changed at least once.

    A resource counts as served on a day if any request for it succeeded. Days without requests do not end a period.
    """
    daily_states = (
        _filter_served_or_missing(log, "log_date")
        .groupBy("resource", "log_date")
        .agg(
            when(F.max("is_served"), "served").otherwise("missing").alias("state"),
            count("*").alias("hits"),
        )
    )
    resource_window = Window.partitionBy("resource")
    date_window = resource_window.orderBy("log_date")
    return (
        daily_states.withColumn(
            "changed", col("state") != lag("state").over(date_window)
        )
        .withColumns(
            {
                "period": count_if("changed").over(date_window),
                "ever": F.max("changed").over(resource_window),
            }
        )
        .filter("ever")
        .groupBy("resource", "period", "state")
        .agg(
            F.min("log_date").alias("first_date"),
            F.max("log_date").alias("last_date"),
            *sums("hits")
        )
        .select("resource", "first_date", "last_date", "state", "hits")
    )
