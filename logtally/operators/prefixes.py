"""Longest-prefix matching as an equi-join.

A text is cut only at the lengths that occur among the prefixes, so the work grows with the number of different
lengths and not with the number of prefixes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    explode_outer,
    left,
    max_by,
    when,
)

from logtally.functions.arrays import bigint_array_literal
from logtally.operators.joins import join_lookup


def longest_prefix_match(
    rows: DataFrame, text: str, prefixes: DataFrame, prefix: str, label: str
) -> DataFrame:
    """Give each of the distinct ``rows`` the ``label`` of the longest ``prefix`` that its ``text`` starts with.

    A prefix with several labels gives the smallest, and a row without a match gets null.
    """
    labels = prefixes.groupBy(col(prefix).alias("_prefix")).agg(
        F.min(label).alias(label)
    )
    matched_length = when(col(label).isNotNull(), F.length("_prefix"))
    return (
        join_lookup(
            explode_prefixes(rows, text, labels, "_prefix"), labels, ["_prefix"], "left"
        )
        .groupBy(*rows.columns)
        .agg(max_by(label, matched_length).alias(label))
    )


def explode_prefixes(
    rows: DataFrame, text: str, prefixes: DataFrame, prefix: str
) -> DataFrame:
    """Repeat each row with every beginning of ``text`` that could be a ``prefix``, or once with null."""
    lengths = bigint_array_literal(
        prefixes.agg(collect_set(F.length(prefix))).first()[0]
    )
    fitting = F.filter(lengths, lambda length: length <= col("_size"))
    # Behind a generator, the text is computed and measured once and not for every length.
    measured = rows.withColumn("_size", explode(array(F.length(text))))
    cut = measured.withColumn("_size", explode_outer(fitting))
    return cut.withColumn(prefix, left(text, col("_size").cast("int"))).drop("_size")
