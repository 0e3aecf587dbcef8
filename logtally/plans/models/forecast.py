"""Forecast daily hits per server several weeks ahead.

A single server's daily counts are too noisy to estimate trend or weekly seasonality, so both are fitted to
site-wide totals. The site forecast is then allocated to each server by its recent share of traffic.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    lit,
    posexplode,
)

from logtally.sources.access_log import filter_not_null
from logtally.sources.scratch import stage

# Half-lives, in days, of the exponentially decaying recency weights.
TREND_HALF_LIFE = 120
SHARE_HALF_LIFE = 42

# A short history gives an unreliable trend, so the slope is shrunk towards 0: by about half at this many days.
TREND_PRIOR_DAYS = 56


def forecast_hits(
    log: DataFrame, first_day: date, last_day: date, horizon: int = 28
) -> DataFrame:
    """Return forecast and actual hits per server for the ``horizon`` days after ``last_day``.

    Trains only on the days from ``first_day`` to ``last_day``, and includes only servers active in that period.
    """
    num_days = (last_day - first_day).days + 1
    day = col("day")
    counts = stage(
        filter_not_null(log.dropna(subset="server_name"), "log_date")
        .groupBy("server_name", datediff("log_date", lit(first_day)).alias("day"))
        .agg(count("*").alias("hits"))
    )
    history = counts.filter(day.between(0, num_days - 1))
    site_hits = dict(history.groupBy("day").sum("hits").collect())
    site_forecast = _fit_site_forecast(
        np.array([site_hits.get(offset, 0) for offset in range(num_days)], dtype=float),
        horizon,
    )
    recent_fitted_hits = (
        float(site_forecast[:num_days] @ _recency_weights(num_days, SHARE_HALF_LIFE))
        or 1.0
    )
    recent_hits = F.sum(
        col("hits") * F.pow(0.5, (num_days - 1 - day) / SHARE_HALF_LIFE)
    )
    return (
        history.groupBy("server_name")
        .agg((recent_hits / recent_fitted_hits).alias("share"))
        .select(
            "*",
            posexplode(lit(site_forecast[num_days:].tolist())).alias(
                "ahead", "site_hits"
            ),
        )
        .withColumn("day", col("ahead") + num_days)
        .join(counts, ["server_name", "day"], "left")
        .select(
            "server_name",
            date_add(lit(first_day), day).alias("log_date"),
            coalesce("hits", lit(0)).alias("actual_hits"),
            (col("share") * col("site_hits")).alias("forecast_hits"),
        )
    )


def _recency_weights(num_days: int, half_life: int) -> np.ndarray:
    return 0.5 ** (np.arange(num_days)[::-1] / half_life)


def _fit_site_forecast(hits: np.ndarray, horizon: int) -> np.ndarray:
    """Fit a ridge trend with multiplicative weekly seasonality from the first day with hits, and extrapolate it."""
    num_days = len(hits)
    start = int(np.argmax(hits > 0))
    days = np.arange(num_days + horizon)
    train_days = days[start:num_days]
    weights = _recency_weights(num_days, TREND_HALF_LIFE)[start:]
    centred_days = days - np.average(train_days, weights=weights)
    slope = (
        weights
        @ (centred_days[train_days] * hits[train_days])
        / (weights @ centred_days[train_days] ** 2 + TREND_PRIOR_DAYS**3 / 12)
    )
    trend = (np.average(hits[train_days], weights=weights) + slope * centred_days).clip(
        0
    ) * (days >= start)
    observed, expected = (
        np.bincount(train_days % 7, weights * values[train_days], 7)
        for values in (hits, trend)
    )
    return trend * ((observed + 1) / (expected + 1))[days % 7]
