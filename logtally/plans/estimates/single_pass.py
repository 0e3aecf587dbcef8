"""Heavy hitters and quantiles computed in a single pass with bounded memory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logtally.functions.periods import month_start
from logtally.operators.ngrams import explode_ngrams
from logtally.operators.sketches import frequent_items, quantiles
from logtally.sources.access_log import filter_not_null


def heavy_hitter_paths(log: DataFrame, one_in: int = 100) -> DataFrame:
    """Return paths with at least ``1 / one_in`` of a month's requests, with their estimated hits."""
    requests = filter_not_null(log, "log_date", "path").select(
        month_start("log_date").alias("log_month"), "path"
    )
    return frequent_items(requests, "path", one_in, ["log_month"]).withColumnRenamed(
        "estimate", "estimated_hits"
    )


def frequent_ngrams(lines: DataFrame, n: int = 6, one_in: int = 5_000) -> DataFrame:
    """Return n-grams that make up at least ``1 / one_in`` of all occurrences, with their estimated counts."""
    ngrams = explode_ngrams(lines.select("line"), "line", n)
    return frequent_items(ngrams, "ngram", one_in).withColumnRenamed(
        "estimate", "estimated_occurrences"
    )


def daily_size_quantiles(
    log: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Return each day's exact count of responses with a size, and observed sizes approximating ``percentiles``."""
    stats = quantiles(
        filter_not_null(log, "log_date", "bytes"),
        "bytes",
        [p / 100 for p in percentiles],
        ["log_date"],
    )
    return stats.select(
        "log_date",
        col("count").alias("responses"),
        *(col("quantiles")[i].alias(f"p{p}_bytes") for i, p in enumerate(percentiles)),
    )
