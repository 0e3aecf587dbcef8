"""Attribution of completed checkouts to external referrers.

A gateway IP has many checkouts and referrals, so the two are never joined. Instead, referrals are numbered globally so
that each checkout's referrals form a contiguous range. Running sums then distribute its credit over that range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    inline,
    lit,
    struct,
    unix_seconds,
    when,
)

from logtally.functions.log_fields import DEFAULT_SITE
from logtally.functions.measures import sums
from logtally.functions.periods import DAY_SECONDS
from logtally.operators.ordering import with_running_sum
from logtally.plans.traffic.origins import external_referrer_host
from logtally.sources.access_log import filter_parsed, page_views
from logtally.sources.scratch import stage

# Tie-break order for events with the same timestamp and line. It makes the lookback window inclusive at both ends.
_OPENS, _REFERS, _CLOSES = range(3)


def attribute_checkouts(
    log: DataFrame,
    goal: str = "/checkout/done.html",
    window_days: int = 30,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution of ``goal`` page views per ``referrer_host``.

    A checkout is attributed to its client's external referrals, from ``window_days`` before it up to and including
    the checkout itself. Checkouts without referrals go to a null host. Each ``line_id`` is counted once.
    """
    numbered_events = stage(
        with_running_sum(
            _build_attribution_events(log, goal, window_days, site),
            ["client_ip", "at", "place"],
            "refers",
        )
    )
    event_type = col("place.event")
    referral_number = col("running_sum")
    bounds = (F.min(referral_number) + 1).alias("first"), F.max(referral_number).alias(
        "last"
    )
    referral_ranges = (
        numbered_events.filter(event_type != _REFERS).groupBy("line_id").agg(*bounds)
    )
    # Referral number 0 is a sentinel for checkouts without a referral.
    first, last = (
        when(col("first") <= col("last"), col(bound)).otherwise(0)
        for bound in ("first", "last")
    )
    # Use decimals so that adding and later subtracting a share leaves no rounding error in the running sum.
    share = (1 / (last - first + 1)).cast("decimal(19,18)")

    def build_delta(
        number: Column, delta: Column, first_touches: int = 0, last_touches: int = 0
    ) -> Column:
        counts = lit(first_touches).alias("first_checkouts"), lit(last_touches).alias(
            "last_checkouts"
        )
        return struct(
            number.alias("number"), delta.cast("decimal(19,18)").alias("step"), *counts
        )

    deltas = array(
        build_delta(first, share, first_touches=1),
        build_delta(last, lit(0), last_touches=1),
        build_delta(last + 1, -share),
    )
    referrals = numbered_events.filter(event_type == _REFERS).select(
        "referrer_host", inline(array(build_delta(referral_number, lit(0))))
    )
    net_deltas = (
        referrals.unionByName(
            referral_ranges.select(inline(deltas)), allowMissingColumns=True
        )
        .groupBy("number")
        .agg(
            F.max("referrer_host").alias("referrer_host"),
            *sums("step", "first_checkouts", "last_checkouts")
        )
    )
    return (
        with_running_sum(net_deltas, ["number"], "step")
        .filter(col("running_sum") > 0)
        .groupBy("referrer_host")
        .agg(
            *sums("first_checkouts", "last_checkouts"),
            F.sum("running_sum").cast("double").alias("shared_checkouts")
        )
    )


def _build_attribution_events(
    log: DataFrame, goal: str, window_days: int, site: str
) -> DataFrame:
    """Return one row per referral, and one each for the start and end of every checkout's lookback window."""
    host = col("referrer_host")
    is_goal = col("is_goal")
    views = page_views(log).select(
        "client_ip",
        "line_id",
        unix_seconds("request_time").alias("at"),
        external_referrer_host(site).alias("referrer_host"),
        (col("resource") == goal).alias("is_goal"),
    )
    event_types = (
        when(is_goal, _OPENS),
        when(host.isNotNull(), _REFERS),
        when(is_goal, _CLOSES),
    )
    is_window_start = col("event") == _OPENS
    events = filter_parsed(views, is_goal | host.isNotNull()).distinct()
    return events.withColumn(
        "event", explode(array_compact(array(*event_types)))
    ).select(
        "client_ip",
        "line_id",
        host,
        (col("at") - is_window_start.cast("bigint") * window_days * DAY_SECONDS).alias(
            "at"
        ),
        struct(when(~is_window_start, col("line_id")).alias("line"), "event").alias(
            "place"
        ),
        (col("event") == _REFERS).cast("int").alias("refers"),
    )
