"""Server errors, delays and outages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    unix_date,
    unix_micros,
    when,
)

from logtally.functions.periods import DAY_SECONDS, seconds_between, time_bucket_index
from logtally.operators.joins import join_lookup
from logtally.operators.ordering import window_in_blocks
from logtally.operators.percentiles import exact_percentiles
from logtally.operators.ranking import top_per_group
from logtally.sources.access_log import filter_not_null
from logtally.sources.scratch import stage

_BUCKET_SECONDS = 60


def error_spikes(
    log: DataFrame, baseline_days: int = 28, factor: int = 3, min_errors: int = 5
) -> DataFrame:
    """Count daily 5xx errors and flag days whose error rate exceeds ``factor`` times the trailing baseline."""
    daily_counts = (
        filter_not_null(log, "log_date", "status")
        .groupBy("log_date")
        .agg(
            count("*").alias("hits"),
            count_if(col("status").rlike(r"^5\d\d\z")).alias("errors"),
        )
        .withColumn("day", unix_date("log_date"))
    )

    def build_baseline(window):
        trailing_window = window.rangeBetween(-baseline_days, -1)
        return {
            f"earlier_{name}": F.sum(name).over(trailing_window)
            for name in ("hits", "errors")
        }

    def multiply(left: Column, right: Column) -> Column:
        return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")

    hits, errors, baseline_hits, baseline_errors = map(
        col, ("hits", "errors", "earlier_hits", "earlier_errors")
    )
    is_spike = (errors >= min_errors) & (
        multiply(errors, baseline_hits) > multiply(factor * baseline_errors, hits)
    )
    return window_in_blocks(
        daily_counts, [], "day", build_baseline, before=baseline_days
    ).select(
        "log_date",
        hits,
        errors,
        (baseline_errors / baseline_hits).alias("baseline_share"),
        coalesce(is_spike, lit(False)).alias("is_spike"),
    )


def collection_delays(log: DataFrame, max_delay_days: int = 180) -> DataFrame:
    """Compute exact percentiles of the request-to-collection delay per server, in seconds.

    The upper percentiles show how long totals stay incomplete. A negative median means the server's clock is
    ahead. Each ``line_id`` is counted once. A delay beyond ``max_delay_days`` in either direction is treated as
    an invalid date, and the line is counted only in ``implausible_lines``.
    """
    delay = seconds_between("request_time", "collected_at")
    valid_delay = when(F.abs(delay) <= max_delay_days * DAY_SECONDS, delay).alias(
        "delay"
    )
    lines = filter_not_null(log.dropna(subset="server_name"), "request_time").select(
        "line_id", "server_name", valid_delay
    )
    delays = stage(lines.distinct().drop("line_id"))
    counts = delays.groupBy("server_name").agg(
        count("delay").alias("line_count"),
        count_if(col("delay").isNull()).alias("implausible_lines"),
    )
    percentiles = {
        "min_seconds": 0,
        "p50_seconds": 50,
        "p95_seconds": 95,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    delay_stats = exact_percentiles(
        delays.dropna(), ["server_name"], "delay", percentiles
    ).drop("count")
    return counts.join(delay_stats, "server_name", "left").withColumn(
        "clock_is_ahead", col("p50_seconds") < 0
    )


def longest_collection_gaps(lines: DataFrame, k: int = 3) -> DataFrame:
    """Return each server's ``k`` longest gaps between consecutively collected lines.

    The first and last timestamps of each one-minute bucket give all gaps between buckets. A bucket is then scanned
    line by line only if its span could contain a gap as long as the ``k``-th longest of those.
    """
    timestamps = lines.dropna(subset="server_name").select(
        "server_name",
        "collected_at",
        time_bucket_index("collected_at", _BUCKET_SECONDS).alias("slot"),
    )
    buckets = stage(
        timestamps.groupBy("server_name", "slot").agg(
            F.min("collected_at").alias("first"), F.max("collected_at").alias("last")
        )
    )
    inter_bucket_gaps = stage(
        _top_k_gaps(_find_gaps(buckets, ["server_name"], "first", "last"), k)
    )
    thresholds = inter_bucket_gaps.filter(col("silence_rank") == k).select(
        "server_name", _micros_between("silent_from", "silent_until").alias("to_beat")
    )
    candidates = join_lookup(buckets, thresholds, ["server_name"], "left")
    candidates = stage(
        candidates.filter(
            _micros_between("first", "last") >= coalesce("to_beat", lit(1))
        ).select("server_name", "slot")
    )
    if candidates.isEmpty():
        return inter_bucket_gaps
    candidate_timestamps = join_lookup(
        timestamps, candidates, ["server_name", "slot"], "left_semi"
    ).distinct()
    intra_bucket_gaps = _find_gaps(
        candidate_timestamps, ["server_name", "slot"], "collected_at", "collected_at"
    )
    return _top_k_gaps(
        inter_bucket_gaps.drop("silence_rank").unionByName(intra_bucket_gaps), k
    )


def _micros_between(start_col: str, end_col: str) -> Column:
    return unix_micros(end_col) - unix_micros(start_col)


def _find_gaps(
    intervals: DataFrame, keys: list[str], start_col: str, end_col: str
) -> DataFrame:
    previous_end = lag(end_col).over(Window.partitionBy(*keys).orderBy(start_col))
    gaps = intervals.select(
        "server_name",
        previous_end.alias("silent_from"),
        col(start_col).alias("silent_until"),
    )
    return gaps.dropna(subset="silent_from")


def _top_k_gaps(gaps: DataFrame, k: int) -> DataFrame:
    order_by = [_micros_between("silent_from", "silent_until").desc(), "silent_from"]
    ranked = top_per_group(gaps, ["server_name"], order_by, k, "silence_rank")
    return ranked.select("server_name", "silence_rank", "silent_from", "silent_until")
