"""Estimates of data size on disk and in memory."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
    unwrap_udt,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
)

# The typical size of a Parquet row group, which is the smallest unit that one task can read.
ROW_GROUP_BYTES = 128 << 20

# Every value takes a slot of this size in a row or an array. Variable-length data is stored after the slots.
_SLOT_BYTES = 8
_VARIABLE_LENGTH_TYPES = (
    StringType,
    BinaryType,
    ArrayType,
    MapType,
    StructType,
    UserDefinedType,
)


class TableSize(NamedTuple):
    """A table's row count and uncompressed size in bytes."""

    rows: int
    bytes: int


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size of a row. File sizes are a poor proxy because similar values compress well."""
    field_sizes = (
        _estimate_value_bytes(
            col("`" + field.name.replace("`", "``") + "`"), field.dataType
        )
        for field in schema
    )
    return sum(field_sizes, lit(_SLOT_BYTES).cast("bigint"))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(_SLOT_BYTES).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = octet_length(value)
        case ArrayType(elementType=element_type) if isinstance(
            element_type, _VARIABLE_LENGTH_TYPES
        ):
            payload_bytes = aggregate(
                value,
                slot_bytes,
                lambda acc, item: acc + _estimate_value_bytes(item, element_type),
            )
        case ArrayType():
            payload_bytes = array_size(value) * slot_bytes
        case MapType(keyType=key_type, valueType=value_type):
            payload_bytes = _estimate_value_bytes(map_keys(value), ArrayType(key_type))
            payload_bytes += _estimate_value_bytes(
                map_values(value), ArrayType(value_type)
            )
        case StructType():
            payload_bytes = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                slot_bytes,
            )
        case UserDefinedType():
            payload_bytes = _estimate_value_bytes(
                unwrap_udt(value), data_type.sqlType()
            )
        case _:
            return slot_bytes
    return slot_bytes + coalesce(payload_bytes, lit(0))


def estimate_stored_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for stored data or an aggregate of it, derived from file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame, unique_column: str) -> DataFrame:
    """Ensure enough parallelism for expensive per-row work, such as splitting text into n-grams.

    A table too small to give every core a row group or a file is repartitioned. A larger one is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_enough_splits = (
        estimate_stored_bytes(df) >= num_cores * ROW_GROUP_BYTES
        or len(df.inputFiles()) >= num_cores
    )
    return df if has_enough_splits else df.repartition(num_cores, unique_column)
