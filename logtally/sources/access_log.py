"""Parsing of raw log lines into the typed access log shared by all jobs."""

from functools import lru_cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, lit, when

from logtally.functions.log_fields import (
    DEFAULT_SITE,
    is_page_request,
    is_page_view,
    build_parsing_steps,
)
from logtally.sources.tables import read_table


def parse_log(
    lines: DataFrame, line_column: str = "line", site: str = DEFAULT_SITE
) -> DataFrame:
    """Add all parsed log fields to a batch or streaming DataFrame. Malformed lines are kept and never fail the job.

    Catalyst prunes the fields that a job does not use.
    """
    *intermediate_steps, output_fields = _build_parse_steps(
        lines.sparkSession, line_column, site
    )
    for step in (*intermediate_steps, output_fields):
        lines = lines.withColumns(step)
    return lines.drop(*(name for step in intermediate_steps for name in step))


@lru_cache(maxsize=8)
def _build_parse_steps(
    session: SparkSession, line_column: str, site: str
) -> list[dict[str, Column]]:
    """Build the parsing expressions. Cached per session because this takes hundreds of JVM calls."""
    return build_parsing_steps(col(line_column), site)


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the ``access_log`` table."""
    return parse_log(read_table(spark, data_dir, "access_log"))


def filter_parsed(log: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed fields while preventing predicate pushdown.

    Catalyst would push a regular filter below the parsing projections and re-parse the line for every field
    reference. Exploding a single-element or null array keeps the same rows but is not pushed down.
    """
    return log.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def filter_not_null(log: DataFrame, *fields: str) -> DataFrame:
    """Keep the rows where all of ``fields`` are non-null."""
    return filter_parsed(
        log, reduce(and_, (col(field).isNotNull() for field in fields))
    )


def page_views(log: DataFrame) -> DataFrame:
    """Return page views with a valid timestamp. A pre-filter on the resource discards most other rows."""
    return filter_parsed(log.filter(is_page_request()), is_page_view())


def page_transitions(log: DataFrame) -> DataFrame:
    """Count how often visitors followed an internal link from a ``source`` page to a different ``target`` page."""
    transitions = filter_parsed(
        page_views(log), col("referring_page") != col("resource")
    )
    edge_columns = col("referring_page").alias("source"), col("resource").alias(
        "target"
    )
    return transitions.groupBy(*edge_columns).agg(count("*").alias("weight"))
