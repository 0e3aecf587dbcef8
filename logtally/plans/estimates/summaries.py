"""Compact stored sketches for querying client metrics without scanning the log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    xxhash64,
)

from logtally.functions.periods import period_start
from logtally.operators.sketches import CountMin
from logtally.sources.access_log import filter_not_null
from logtally.sources.reports import new_output

# 2^14 registers take 16 KiB per day and give a standard error of 0.8%.
HLL_REGISTER_BITS = 14

HITS_SKETCH = CountMin.for_error(share_of_rows=1 / 50_000, chance=0.005)


def save_daily_clients(log: DataFrame, sketch_dir: str) -> None:
    """Write one HyperLogLog sketch of client IPs per day."""
    # Hash the IPs first: the sketch ignores empty strings, which count as a client here.
    sketch = hll_sketch_agg(xxhash64("client_ip"), HLL_REGISTER_BITS)
    with new_output(log.sparkSession, sketch_dir) as staging_dir:
        filter_not_null(log, "log_date").groupBy("log_date").agg(
            sketch.alias("clients")
        ).write.parquet(staging_dir)


def clients_per_period(
    spark: SparkSession,
    sketch_dir: str,
    periods: Sequence[str] = ("day", "month", "year"),
) -> DataFrame:
    """Estimate distinct clients for each calendar period with traffic by merging the daily sketches."""
    buckets = (
        struct(
            lit(p).alias("period"), period_start("log_date", p).alias("period_start")
        )
        for p in periods
    )
    sketches = _daily_sketches(spark, sketch_dir).select(
        "clients", inline(array(*buckets))
    )
    return sketches.groupBy("period", "period_start").agg(_estimate_distinct_clients())


def clients_between(
    spark: SparkSession, sketch_dir: str, start: date, end: date
) -> DataFrame:
    """Estimate distinct clients from ``start`` to ``end`` inclusive by merging the daily sketches."""
    return (
        _daily_sketches(spark, sketch_dir)
        .filter(col("log_date").between(start, end))
        .agg(_estimate_distinct_clients())
    )


def _daily_sketches(spark: SparkSession, sketch_dir: str) -> DataFrame:
    return spark.read.schema("log_date date, clients binary").parquet(sketch_dir)


def _estimate_distinct_clients() -> Column:
    return hll_sketch_estimate(hll_union_agg("clients", True)).alias(
        "estimated_clients"
    )


def save_client_hits(
    log: DataFrame, sketch_dir: str, sketch: CountMin = HITS_SKETCH
) -> None:
    """Write a count-min sketch of hits per client."""
    with new_output(log.sparkSession, sketch_dir) as staging_dir:
        sketch.summarise(filter_not_null(log, "client_ip"), "client_ip").write.parquet(
            staging_dir
        )


def estimate_client_hits(
    clients: DataFrame, sketch_dir: str, sketch: CountMin = HITS_SKETCH
) -> DataFrame:
    """Estimate hits per distinct ``client_ip`` from a stored count-min sketch, which never underestimates.

    ``sketch`` must have the same dimensions as the stored sketch.
    """
    cells = clients.sparkSession.read.schema("cell bigint, count bigint").parquet(
        sketch_dir
    )
    client_ips = clients.select("client_ip").dropna().distinct()
    return sketch.estimate(cells, client_ips, "client_ip").withColumnRenamed(
        "estimate", "estimated_hits"
    )
