"""Row numbers, running sums and bounded windows over a global ordering, without a single-partition shuffle."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from logtally.functions.arrays import nested_literal
from logtally.sources.scratch import stage

BLOCK_SIZE = 4_096

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global row number as ``position``. ``order_by`` must not produce ties."""
    partitioned = _range_partition(df, order_by)
    (row_offsets,) = _partition_offsets(partitioned, count("*"))
    position = _lookup_by_partition(row_offsets) + col("_row") + 1
    return partitioned.withColumn("position", position).drop("_slice", "_row")


def with_running_sum(
    df: DataFrame, order_by: Sequence[Column | str], weight: str
) -> DataFrame:
    """Add ``position`` and the inclusive ``running_sum`` and ``grand_total`` of an exact numeric ``weight`` column."""
    partitioned = _range_partition(df, order_by)
    row_offsets, weight_offsets = _partition_offsets(
        partitioned, count("*"), F.sum(weight)
    )
    ((_, sum_type),) = partitioned.select(F.sum(weight)).dtypes
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.repartitionById(len(row_offsets) - 1, col("_slice")).select(
        *df.columns,
        (_lookup_by_partition(row_offsets) + col("_row") + 1).alias("position"),
        (
            _lookup_by_partition(weight_offsets, sum_type)
            + F.sum(weight).over(running_window)
        ).alias("running_sum"),
        lit(weight_offsets[-1]).cast(sum_type).alias("grand_total"),
    )


def window_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window ``columns`` that look at most ``before`` positions back and ``after`` positions ahead.

    Equivalent to a window partitioned by ``keys`` and ordered by ``position_col``, an integer column that is
    unique within each group. To bound the window partition size, each group is split into blocks of positions,
    and rows near a block boundary are replicated into the adjacent block.
    """
    block_size = max(BLOCK_SIZE, before + after)
    position = col(position_col)
    block_ids = sequence(
        floor((position - after) / block_size), floor((position + before) / block_size)
    )
    return (
        df.withColumn("_block", explode(block_ids))
        .withColumns(columns(Window.partitionBy(*keys, "_block").orderBy(position_col)))
        .filter(col("_block") == floor(position / block_size))
        .drop("_block")
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows. The result is staged because each sort samples its own range boundaries."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return stage(
        sorted_df.withColumns({"_slice": spark_partition_id(), "_row": row_index})
    )


def _partition_offsets(partitioned: DataFrame, *aggs: Column) -> list[list[int]]:
    """Return each aggregate's offset per partition, followed by its grand total. Collects one row per partition."""
    totals = {
        index: values
        for index, *values in partitioned.groupBy("_slice").agg(*aggs).collect()
    }
    per_partition = [
        totals.get(index, [0] * len(aggs))
        for index in range(max(totals, default=0) + 1)
    ]
    return [list(accumulate(values, initial=0)) for values in zip(*per_partition)]


def _lookup_by_partition(values: list, data_type: str = "bigint") -> Column:
    return get(
        nested_literal(list(map(str, values)), "array<string>").cast(
            f"array<{data_type}>"
        ),
        "_slice",
    )
