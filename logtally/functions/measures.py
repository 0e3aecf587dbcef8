"""Aggregate expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    raise_error,
    struct,
    when,
)


def hits_and_bytes() -> list[Column]:
    """Return the ``hits`` and ``total_bytes`` aggregates for log rows, treating null ``bytes`` as 0."""
    return [F.count("*").alias("hits"), sum_or_zero("bytes").alias("total_bytes")]


def sums(*columns: str) -> list[Column]:
    """Sum each column and keep its name, for rolling up partial aggregates."""
    return [F.sum(column).alias(column) for column in columns]


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows for which ``condition`` is true."""
    return count_if(condition) / F.count("*")


def max_by_weight(value_col: str, weight_col: str) -> Column:
    """Return the non-null value with the largest integer weight, breaking ties by smallest value."""
    # Bitwise NOT reverses the order of integers and, unlike negation, cannot overflow.
    sort_key = struct(bitwise_not(weight_col), col(value_col))
    return F.min(when(col(value_col).isNotNull(), sort_key))[value_col]


def percentile_position(count: Column, percent: int) -> Column:
    """Return the 1-based position of the nearest-rank percentile among ``count`` ascending values."""
    return call_function("div", count * percent + 99, lit(100))


def widen_integer(value: Column) -> Column:
    """Cast an integer to a wide decimal so that partial sums do not overflow in any aggregation order."""
    return value.cast("decimal(28,0)")


def checked_bigint(total: Column) -> Column:
    """Cast a widened sum to bigint, failing the job on overflow regardless of ANSI mode."""
    message = concat(lit("total does not fit in 64 bits: "), total.cast("string"))
    return coalesce(total.try_cast("bigint"), raise_error(message))
