"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from logtally.functions.measures import percentile_position
from logtally.operators.joins import with_group_totals
from logtally.operators.ordering import with_running_sum


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute each group's ``count`` and the named nearest-rank ``percentiles`` of the non-null ``value_col``.

    Percentiles are derived from a histogram with a distributed running sum, so a large group is never sorted
    in a single task.
    """
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("times"))
    cumulative = with_group_totals(
        with_running_sum(histogram, [*keys, value_col], "times").drop(
            "position", "grand_total"
        ),
        keys,
        F.min(col("running_sum") - col("times")).alias("before_group"),
        F.sum("times").alias("count"),
    )
    running_count = col("running_sum") - col("before_group")
    return cumulative.groupBy(*keys, "count").agg(
        *(
            F.min(
                when(
                    running_count >= percentile_position(col("count"), percent),
                    col(value_col),
                )
            ).alias(name)
            for name, percent in percentiles.items()
        )
    )
