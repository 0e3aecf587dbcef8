"""Top-k rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)
