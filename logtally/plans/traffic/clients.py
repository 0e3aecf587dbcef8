"""Traffic by client.

Per-client windows run over daily or monthly aggregates rather than raw log lines. This avoids skew: a
high-volume gateway costs no more than a daily visitor.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    stack,
    unix_date,
    when,
)

from logtally.functions.measures import max_by_weight, hits_and_bytes, sum_or_zero, sums
from logtally.functions.periods import month_number, month_start
from logtally.operators.joins import join_lookup
from logtally.operators.ordering import with_running_sum
from logtally.operators.ranking import top_per_group
from logtally.plans.reports.questions import top_clients_with_bytes
from logtally.sources.access_log import filter_not_null

# Sentinel epoch days outside the valid date range, used as the bounds of open-ended periods.
_BEFORE_ALL, _AFTER_ALL = -(1 << 40), 1 << 40


def ranked_clients(log: DataFrame) -> DataFrame:
    """Return each client's hits, bytes, rank by hits and cumulative share of all hits."""
    totals = top_clients_with_bytes(k=None).answer(log)
    return with_running_sum(totals, [desc("hits"), "client_ip"], "hits").select(
        *totals.columns,
        col("position").alias("hit_rank"),
        (col("running_sum") / col("grand_total")).alias("running_share"),
    )


def top_downloaders(log: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` clients by bytes per month, each with its top resource by bytes."""
    per_client = (
        filter_not_null(log, "log_date", "resource", "bytes")
        .groupBy(month_start("log_date").alias("log_month"), "client_ip", "resource")
        .agg(*hits_and_bytes())
        .groupBy("log_month", "client_ip")
        .agg(
            *sums("hits", "total_bytes"),
            max_by_weight("resource", "total_bytes").alias("main_resource"),
        )
    )
    top_k = top_per_group(
        per_client, ["log_month"], [desc("total_bytes"), "client_ip"], k, "byte_rank"
    )
    return top_k.select(
        "log_month", "byte_rank", "client_ip", "hits", "total_bytes", "main_resource"
    )


def active_clients(
    log: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """For each day with traffic, count the new clients and the exact distinct clients in each trailing window.

    A client is attributed to its latest visit until the next one. These intervals are pre-aggregated by start
    date and length, so only the aggregates are exploded across the following days.
    """
    client_window = Window.partitionBy("client_ip").orderBy("log_date")
    days_to_next = datediff(lead("log_date").over(client_window), "log_date")
    visit_intervals = (
        filter_not_null(log, "log_date")
        .select("client_ip", "log_date")
        .distinct()
        .select(
            "log_date",
            least(days_to_next, lit(max(window_days))).alias("days"),
            lag("log_date").over(client_window).isNull().alias("is_first"),
        )
        .groupBy("log_date", "days")
        .agg(count("*").alias("clients"), count_if("is_first").alias("first_visits"))
    )
    age = col("age")
    return (
        visit_intervals.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("log_date", age).alias("log_date"))
        .agg(
            F.sum(when(age == 0, col("first_visits"))).alias("new_clients"),
            *(
                F.sum(when(age < days, col("clients"))).alias(f"clients_{days}d")
                for days in window_days
            ),
        )
        .dropna(subset="new_clients")
    )


def retention_cohorts(log: DataFrame) -> DataFrame:
    """Compute monthly active clients and retention for each cohort of clients first seen in the same month."""
    client_months = (
        filter_not_null(log, "log_date")
        .select("client_ip", month_start("log_date").alias("month"))
        .distinct()
    )
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_month"))
    return (
        client_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("client_ip"))
        )
        .groupBy(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "months_later"
            ),
        )
        .agg(count("*").alias("active_clients"))
        .withColumn("retention", col("active_clients") / cohort_size)
    )


def watch_list_traffic(log: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return the client's hits, bytes and last seen date within the period of each watch-list entry.

    Totals are the difference between the client's running totals at the two period boundaries, so each entry
    costs two lookups regardless of the period's length or the number of overlapping entries.
    """
    day_before_start = coalesce(unix_date("from_date") - 1, lit(_BEFORE_ALL))
    end_day = greatest(
        coalesce(unix_date("until_date"), lit(_AFTER_ALL)), day_before_start
    )
    boundaries = watch_list.select(
        "watch_id",
        "client_ip",
        stack(lit(2), lit(-1), day_before_start, lit(1), end_day).alias("sign", "day"),
    )
    daily_totals = (
        filter_not_null(log, "log_date")
        .groupBy("client_ip", "log_date")
        .agg(*hits_and_bytes())
        .join(watch_list.select("client_ip").distinct(), "client_ip", "left_semi")
        .withColumn("day", unix_date("log_date").cast("bigint"))
    )
    running_window = Window.partitionBy("client_ip").orderBy("day")
    running_totals = (
        daily_totals.unionByName(
            boundaries.select("client_ip", "day").distinct(), allowMissingColumns=True
        )
        .select(
            "client_ip",
            "day",
            col("log_date").isNull().alias("is_end"),
            F.sum("hits").over(running_window).alias("hits"),
            F.sum("total_bytes").over(running_window).alias("total_bytes"),
            F.max("log_date").over(running_window).alias("last_seen"),
        )
        .filter("is_end")
    )

    def period_total(total_col: str) -> Column:
        return sum_or_zero(col("sign") * col(total_col))

    return (
        join_lookup(boundaries, running_totals, ["client_ip", "day"])
        .groupBy("watch_id")
        .agg(
            period_total("hits").alias("hits"),
            period_total("total_bytes").alias("total_bytes"),
            when(period_total("hits") > 0, F.max("last_seen")).alias("last_seen"),
        )
    )
