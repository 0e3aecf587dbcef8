"""Reuse distance: the number of distinct other keys accessed since a key's previous access.

Each row between two accesses of a key counts as a distinct key, unless it is itself a reuse nested entirely within
that interval. Nested reuses are counted on a grid of position blocks: by sorting within each grid row and column,
and by running sums across the remaining cells. The block size grows with the square root of the row count, so both
the blocks and the grid stay much smaller than the input.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, floor, lag, lit, sequence, when

from logtally.operators.ordering import window_in_blocks, with_position
from logtally.operators.reuse_tasks import add_nested_counts
from logtally.sources.scratch import stage, staged_size

_REUSES_SCHEMA = "now bigint, before bigint, row bigint, column bigint, nested bigint"


def with_reuse_distance(
    accesses: DataFrame, key: str, order_by: list[str]
) -> DataFrame:
    """Replace ``key`` and ``order_by`` with ``distance`` (null on first access). The ordering must have no ties."""
    numbered = (
        with_position(accesses, order_by)
        .drop(*order_by)
        .withColumnRenamed("position", "now")
    )

    def get_previous_access(window: WindowSpec) -> dict[str, Column]:
        return {
            "before": when(lag(key).over(window) == col(key), lag("now").over(window))
        }

    lagged = window_in_blocks(
        with_position(numbered, [key, "now"]),
        [],
        "position",
        get_previous_access,
        before=1,
    )
    lagged = stage(lagged.drop(key, "position"))
    block_size = 8 * isqrt(staged_size(lagged).rows) + 1
    cell = floor(col("now") / block_size).alias("row"), floor(
        col("before") / block_size
    ).alias("column")
    reuses = lagged.dropna(subset="before").select(
        "now", "before", *cell, lit(0).cast("bigint").alias("nested")
    )
    nested_counts = (
        reuses.groupBy("row")
        .applyInArrow(lambda table: add_nested_counts(table, ["now"]), _REUSES_SCHEMA)
        .groupBy("column")
        .applyInArrow(
            lambda table: add_nested_counts(table, ["row", "before"]), _REUSES_SCHEMA
        )
        .join(
            _count_nested_in_other_cells(
                reuses, staged_size(lagged).rows // block_size + 1
            ),
            ["row", "column"],
        )
    )
    distance = col("now") - col("before") - 1 - col("nested") - col("elsewhere")
    return lagged.join(
        nested_counts.select("now", distance.alias("distance")), "now", "left"
    ).drop("now", "before")


def _count_nested_in_other_cells(reuses: DataFrame, num_blocks: int) -> DataFrame:
    """For each non-empty grid cell, count the reuses in earlier rows and later columns as ``elsewhere``."""
    empty_grid = reuses.sparkSession.range(num_blocks).select(
        "id", explode(sequence(lit(0), "id")), lit(0)
    )
    cells = reuses.select("row", "column", lit(1).alias("own")).union(empty_grid)
    cell_count = col("own")
    sum_above = col("above")
    return (
        cells.groupBy("row", "column")
        .agg(F.sum(cell_count).alias("own"))
        .withColumn(
            "above",
            F.sum(cell_count).over(Window.partitionBy("column").orderBy("row"))
            - cell_count,
        )
        .withColumn(
            "elsewhere",
            F.sum(sum_above).over(Window.partitionBy("row").orderBy(desc("column")))
            - sum_above,
        )
        .filter(cell_count > 0)
        .select("row", "column", "elsewhere")
    )
