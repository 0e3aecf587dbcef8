"""Test helpers for comparing results and running reference SQL in DuckDB."""

import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest

from logtally.sources.filesystem import FileSystem
from logtally.sources.tables import SCHEMAS, table_path


def collect_sorted(table):
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps as naive UTC."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return sort_rows(zip(*(column.to_pylist() for column in columns)))


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = collect_sorted(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def _same_value(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def disable_broadcast_and_coalescing(spark):
    """Disable automatic broadcast joins and shuffle partition coalescing to simulate large inputs."""
    return settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def get_executed_plan(df):
    """Execute a query and return its final physical plan."""
    df.toArrow()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return (
        output.getvalue().rpartition("\n+- == Initial Plan ==")[0] or output.getvalue()
    )


@contextmanager
def stopped_before_commit():
    """Inject a failure between writing data and committing it, and assert that the block raises."""
    with patch.object(
        FileSystem, "publish", side_effect=OSError("stopped")
    ), pytest.raises(Exception, match="stopped"):
        yield
