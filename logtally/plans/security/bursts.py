"""Detect bursts of requests from a single client.

Requests are pre-aggregated per client and second, and the sliding sums are partitioned into time blocks, so a
request flood cannot skew a window partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, timestamp_seconds, unix_seconds

from logtally.functions.measures import max_by_weight
from logtally.operators.joins import join_lookup
from logtally.operators.ordering import window_in_blocks
from logtally.sources.access_log import filter_not_null, filter_parsed
from logtally.sources.scratch import stage

# The site's login endpoint and its response status codes.
LOGIN_RESOURCE = "/account/login"
LOGIN_SUCCESS_STATUS = "302"
LOGIN_FAILURE_STATUS = "401"


def peak_rates(log: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Return each client's total hits, peak hits in any ``window_seconds`` window, and earliest peak start time."""
    epoch_seconds = unix_seconds("request_time").alias("second")
    per_second = (
        filter_not_null(log, "request_time").groupBy("client_ip", epoch_seconds).count()
    )

    def rolling_hits(window):
        return {
            "span_hits": F.sum("count").over(window.rangeBetween(0, window_seconds - 1))
        }

    return (
        window_in_blocks(
            per_second, ["client_ip"], "second", rolling_hits, after=window_seconds - 1
        )
        .groupBy("client_ip")
        .agg(
            F.sum("count").alias("hits"),
            F.max("span_hits").alias("peak_hits"),
            timestamp_seconds(max_by_weight("second", "span_hits")).alias("peak_start"),
        )
    )


def logins_after_failures(
    log: DataFrame, window_seconds: int = 600, min_failures: int = 5
) -> DataFrame:
    """Return successful logins whose client had at least ``min_failures`` failures in the preceding ``window_seconds``."""
    is_login = (col("method") == "POST") & col("status").isin(
        LOGIN_SUCCESS_STATUS, LOGIN_FAILURE_STATUS
    )
    logins = filter_not_null(
        filter_parsed(log.filter(col("resource") == LOGIN_RESOURCE), is_login),
        "request_time",
    )
    logins = logins.select("line_id", "client_ip", "request_time", "status")
    logins = stage(logins.distinct().withColumn("second", unix_seconds("request_time")))
    is_failure = col("status") == LOGIN_FAILURE_STATUS
    per_second = logins.groupBy("client_ip", "second").agg(
        count_if(is_failure).alias("refused")
    )

    def rolling_failures(window):
        return {
            "failures": F.sum("refused").over(window.rangeBetween(-window_seconds, -1))
        }

    suspect_seconds = window_in_blocks(
        per_second, ["client_ip"], "second", rolling_failures, before=window_seconds
    )
    suspect_seconds = suspect_seconds.filter(col("failures") >= min_failures)
    suspect_logins = join_lookup(
        logins.filter(~is_failure), suspect_seconds, ["client_ip", "second"]
    )
    return suspect_logins.select("line_id", "client_ip", "request_time", "failures")
