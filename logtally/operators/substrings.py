"""Maximal frequent substring mining.

At every position, the longest frequent substring starting there is found by exponential search: the step size first
grows and then shrinks. Each pass counts the fingerprints of the current candidates. A position therefore costs a few
fixed-size rows per pass at any length, the number of passes is logarithmic in the longest result, and text is only
extracted for the output. Positions are never shuffled or stored; only each task's partial sums are shuffled.
Candidates containing a known infrequent substring are pruned, which avoids counting the many long substrings that
occur only once.

All occurrences of a substring with no frequent extension take the same steps, so its count is exact. Other substrings
may be undercounted and end a search early, but they are prefixes of a longer result and are therefore dropped.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from logtally.operators.substring_tasks import (
    count_next_lengths,
    longest_strings,
    spell_out,
    unfinished_texts,
)
from logtally.sources.scratch import stage

_FINGERPRINT = ["high", "low"]
_FINGERPRINT_SCHEMA = "high bigint, low bigint"


def maximal_frequent_substrings(texts: DataFrame, min_weight: int) -> DataFrame:
    """Given ``text`` and ``weight`` rows, return each frequent ``substring`` not contained in a longer frequent one.

    A substring is frequent if the texts containing it within one line have a total ``weight`` of at least
    ``min_weight``. Frequent fingerprints are broadcast to every task. With a threshold of 1% of the total weight,
    their number per pass is at most 400 times the mean text length, regardless of the number of texts.
    """
    texts = active_texts = texts.filter(col("text") != "").select(
        make_valid_utf8("text").alias("text"), "weight"
    )
    frequent_by_pass = []
    counts_by_pass = []
    active_bytes = None
    while True:
        schema = f"{_FINGERPRINT_SCHEMA}, weight bigint, bytes_left bigint"
        candidates = _in_tasks(
            active_texts, count_next_lengths, schema, frequent_by_pass
        )
        totals = candidates.groupBy(_FINGERPRINT).agg(
            *(F.sum(name).alias(name) for name in ("weight", "bytes_left"))
        )
        pass_result = stage(
            totals.filter((col("weight") >= min_weight) | (col("bytes_left") > 0))
        )
        counts_by_pass.append(pass_result.dropna(subset="high").drop("bytes_left"))
        pass_table = pass_result.toArrow()
        bytes_left = sum(pass_table["bytes_left"].drop_null().to_pylist())
        if not bytes_left:
            break
        frequent_by_pass.append(
            _to_sorted_matrix(pass_table.drop_columns("bytes_left").drop_null())
        )
        active_bytes = active_bytes or bytes_left
        # Each staged copy is at most half the size of the previous one, so their total is smaller than the input.
        if 2 * bytes_left <= active_bytes:
            active_texts = stage(
                _in_tasks(
                    active_texts,
                    unfinished_texts,
                    "text string, weight bigint",
                    frequent_by_pass,
                )
            )
            active_bytes = bytes_left

    matches = _in_tasks(
        texts,
        longest_strings,
        f"{_FINGERPRINT_SCHEMA}, length bigint, covered_any boolean",
        frequent_by_pass,
    )
    uncovered = (
        matches.groupBy(*_FINGERPRINT, "length")
        .agg(F.max("covered_any").alias("covered"))
        .filter("NOT covered")
    )
    targets = _to_sorted_matrix(uncovered.drop("covered").toArrow())
    substrings = _in_tasks(
        texts,
        spell_out,
        f"{_FINGERPRINT_SCHEMA}, substring string, extends boolean",
        frequent_by_pass,
        targets,
    )
    return (
        reduce(DataFrame.union, counts_by_pass)
        .unionByName(substrings, allowMissingColumns=True)
        .groupBy(_FINGERPRINT)
        .agg(*(F.max(name).alias(name) for name in ("substring", "weight", "extends")))
        .filter("NOT extends")
        .select("substring", "weight")
    )


def _in_tasks(
    texts: DataFrame, task: Callable, schema: str, *arguments: object
) -> DataFrame:
    broadcast_args = texts.sparkSession.sparkContext.broadcast(arguments)
    return texts.mapInArrow(
        lambda batches: task(batches, *broadcast_args.value), schema
    )


def _to_sorted_matrix(table: pa.Table) -> np.ndarray:
    """Convert a small table to a matrix with one row per table column, sorted by fingerprint."""
    return np.array(
        [column.to_numpy() for column in table.sort_by("high").columns], np.int64
    )
