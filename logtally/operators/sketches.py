"""Bounded-size sketches for approximate frequencies and quantiles."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, e, log

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from logtally.operators.joins import join_lookup

# Per-task sketches are first merged into this many buckets, so that no single task has to merge them all.
NUM_MERGE_BUCKETS = 256

# A frequent-items sketch with m counters overcounts by at most this factor times (row count / m).
_ERROR_PER_COUNTER = 3.5 * 0.75

# Gives a rank error of about 0.15%.
_KLL_SIZE = 2_048


def frequent_items(
    df: DataFrame, item_col: str, inverse_support: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the items that make up at least ``1 / inverse_support`` of their group, with a count ``estimate``.

    There are no false negatives. Estimates never undercount and overcount by at most half the threshold, so no
    item below half the threshold is returned. Memory usage depends only on ``inverse_support``.
    """
    # Spark reports an item only if its lower bound exceeds the error, so keep the error below half the threshold.
    num_counters = lit(ceil(2.25 * inverse_support * _ERROR_PER_COUNTER))
    partial = _group_by_merge_bucket(df, keys, item_col).agg(
        call_function("approx_top_k_accumulate", col(item_col), num_counters).alias(
            "_sketch"
        ),
        count(item_col).alias("_rows"),
    )
    # Group by a constant so that empty input yields no groups, since there would be no sketches to merge.
    merged = partial.groupBy(*keys, lit(True).alias("_all")).agg(
        call_function("approx_top_k_combine", col("_sketch"), num_counters).alias(
            "_sketch"
        ),
        F.sum("_rows").alias("_rows"),
    )
    top_items = call_function(
        "approx_top_k_estimate", col("_sketch"), lit(2 * inverse_support)
    )
    return (
        merged.select(*keys, "_rows", inline(top_items).alias(item_col, "estimate"))
        .filter(col("estimate") >= col("_rows") / inverse_support)
        .drop("_rows")
    )


def quantiles(
    df: DataFrame, value_col: str, probabilities: Sequence[float], keys: Sequence[str]
) -> DataFrame:
    """Compute each group's ``count`` and approximate ``quantiles`` of the integer ``value_col`` with a KLL sketch.

    Each quantile is a value from the input, with a rank error well under 1% of the count.
    """
    size = lit(_KLL_SIZE)
    partial = _group_by_merge_bucket(df, keys, value_col).agg(
        kll_sketch_agg_bigint(value_col, size).alias("_sketch")
    )
    merged = partial.groupBy(*keys).agg(
        kll_merge_agg_bigint("_sketch", size).alias("_sketch")
    )
    return merged.select(
        *keys,
        kll_sketch_get_n_bigint("_sketch").alias("count"),
        kll_sketch_get_quantile_bigint("_sketch", lit(list(probabilities))).alias(
            "quantiles"
        ),
    )


def _group_by_merge_bucket(
    df: DataFrame, keys: Sequence[str], column: str
) -> GroupedData:
    return df.select(
        *keys, column, (spark_partition_id() % NUM_MERGE_BUCKETS).alias("_merger")
    ).groupBy(*keys, "_merger")


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch (Cormode and Muthukrishnan, 2005), stored as a table of its non-zero cells.

    Sketches with the same dimensions can be merged by summing their cells.
    """

    width: int
    depth: int

    @classmethod
    def for_error(cls, share_of_rows: float, chance: float) -> "CountMin":
        """Size a sketch so that the probability of overcounting by more than ``share_of_rows`` is at most ``chance``."""
        return cls(width=ceil(e / share_of_rows), depth=ceil(log(1 / chance)))

    def summarise(self, df: DataFrame, item_col: str) -> DataFrame:
        """Build the sketch as at most ``width * depth`` rows of ``cell`` and ``count``."""
        return df.select(self._cells(item_col)).groupBy("cell").count()

    def estimate(self, sketch: DataFrame, items: DataFrame, item_col: str) -> DataFrame:
        """Return a count ``estimate`` for each distinct item. Estimates are never below the true count."""
        probes = join_lookup(
            items.select(item_col, self._cells(item_col)), sketch, ["cell"], "left"
        )
        return probes.groupBy(item_col).agg(
            F.min(coalesce("count", lit(0))).alias("estimate")
        )

    def _cells(self, item_col: str) -> Column:
        buckets = (
            pmod(xxhash64(lit(row), item_col), lit(self.width))
            for row in range(self.depth)
        )
        return explode(
            array(*(row * self.width + bucket for row, bucket in enumerate(buckets)))
        ).alias("cell")
