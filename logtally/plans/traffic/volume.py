"""Traffic over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    desc,
    last_day,
    lit,
    pmod,
    row_number,
    timestamp_seconds,
    when,
)

from logtally.functions.measures import (
    max_by_weight,
    hits_and_bytes,
    percentile_position,
    sums,
)
from logtally.functions.periods import (
    DAY_SECONDS,
    HOUR_SECONDS,
    month_start,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from logtally.operators.percentiles import exact_percentiles
from logtally.sources.access_log import filter_not_null, filter_parsed

BILLING_SLOT_SECONDS = 300


def daily_traffic(log: DataFrame) -> DataFrame:
    """Aggregate hits, clients, 404s and bytes per logged date. A byte total is null if it has no non-null inputs."""
    per_client = (
        filter_not_null(log, "log_date")
        .groupBy("log_date", "client_ip")
        .agg(
            count("*").alias("hits"),
            count_if(col("status") == "404").alias("not_found_hits"),
            F.sum("bytes").alias("total_bytes"),
            F.sum(when(col("status") == "200", col("bytes"))).alias("ok_bytes"),
        )
    )
    return per_client.groupBy("log_date").agg(
        *sums("hits"),
        count("*").alias("client_count"),
        *sums("not_found_hits", "total_bytes", "ok_bytes"),
    )


def traffic_cube(log: DataFrame) -> DataFrame:
    """Aggregate hits, clients and bytes over a cube of month, method and status; a null dimension means "all".

    The log is pre-aggregated to one row per client and cell to limit the cost of the cube's eightfold expansion.
    """
    dimensions = ["log_month", "method", "status"]
    requests = filter_not_null(log, "log_date", "method", "status").withColumn(
        "log_month", month_start("log_date")
    )
    return (
        requests.groupBy(*dimensions, "client_ip")
        .agg(*hits_and_bytes())
        .cube(*dimensions)
        .agg(
            *sums("hits"),
            count_distinct("client_ip").alias("client_count"),
            *sums("total_bytes"),
        )
    )


def peak_bandwidth(log: DataFrame) -> DataFrame:
    """Compute each UTC month's total bytes and its peak and p95 bytes per five-minute slot. Idle slots count as 0."""
    slots = (
        filter_parsed(log, col("request_time").isNotNull() & (col("bytes") > 0))
        .groupBy(time_bucket_start("request_time", BILLING_SLOT_SECONDS).alias("slot"))
        .agg(F.sum("bytes").alias("volume"))
        .withColumn("utc_month", month_start(utc_date("slot")))
    )
    slot_count = dayofmonth(last_day("utc_month")) * (
        DAY_SECONDS // BILLING_SLOT_SECONDS
    )
    # Rank downward from the busiest slot so that idle slots, which have no rows, implicitly take the lowest positions.
    position = (
        slot_count
        + 1
        - row_number().over(Window.partitionBy("utc_month").orderBy(desc("volume")))
    )
    p95_volume = when(
        col("position") == percentile_position(slot_count, 95), col("volume")
    ).otherwise(0)
    return (
        slots.withColumn("position", position)
        .groupBy("utc_month")
        .agg(
            F.sum("volume").alias("total_bytes"),
            F.max("volume").alias("peak_bytes"),
            max_by_weight("slot", "volume").alias("peak_start"),
            F.max(p95_volume).alias("p95_bytes"),
        )
    )


def weekly_profile(log: DataFrame) -> DataFrame:
    """Aggregate hits, bytes and peak hourly hits per UTC weekday (Monday = 1) and hour.

    All 168 hours of the week are included, since idle hours make the best maintenance windows.
    """
    by_hour = filter_not_null(log, "request_time").groupBy(
        time_bucket_start("request_time", HOUR_SECONDS).alias("hour")
    )
    weekday = (F.weekday(utc_date("hour")) + 1).alias("utc_weekday")
    hour_of_day = (
        pmod(time_bucket_index("hour", HOUR_SECONDS), lit(24))
        .cast("int")
        .alias("utc_hour")
    )
    hour_spine = log.sparkSession.range(7 * 24, numPartitions=1)
    return (
        by_hour.agg(*hits_and_bytes())
        .union(
            hour_spine.select(
                timestamp_seconds(col("id") * HOUR_SECONDS), lit(0), lit(0)
            )
        )
        .groupBy(weekday, hour_of_day)
        .agg(*sums("hits", "total_bytes"), F.max("hits").alias("peak_hits"))
    )


def size_percentiles(
    log: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles and the maximum of the response size per status."""
    percentile_cols = {
        f"p{percentile}_bytes": percentile for percentile in percentiles
    } | {"max_bytes": 100}
    return exact_percentiles(
        filter_not_null(log, "bytes"), ["status"], "bytes", percentile_cols
    ).withColumnRenamed("count", "responses")
