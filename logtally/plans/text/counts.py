"""Character n-gram counts and derived statistics."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    left,
    length,
    lit,
    log2,
    sequence,
)

from logtally.operators.joins import join_lookup
from logtally.operators.ngrams import explode_ngrams
from logtally.operators.ranking import top_per_group
from logtally.operators.substrings import maximal_frequent_substrings
from logtally.sources.reports import write_report
from logtally.sources.scratch import stage
from logtally.sources.sizing import repartition_if_small


def ngram_counts(
    df: DataFrame, text_col: str = "line", n: int = 2, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each ``ngram``, including overlapping ones, optionally per group."""
    ngrams = explode_ngrams(df.select(*by, text_col), text_col, n)
    return ngrams.groupBy(*by, "ngram").agg(count("*").alias("occurrences"))


def write_ngram_counts(lines: DataFrame, n: int, output_dir: str) -> None:
    """Write the counts as a report, sorted by n-gram in byte order."""
    write_report(ngram_counts(lines, n=n).orderBy("ngram"), output_dir)


def top_ngrams(
    df: DataFrame, text_col: str, by: str, n: int = 3, k: int = 100
) -> DataFrame:
    """Return the ``k`` most frequent n-grams per group, each with its ``share`` of the group's occurrences."""
    counts = stage(ngram_counts(df, text_col, n, [by]))
    top_k = top_per_group(counts, [by], [desc("occurrences"), "ngram"], k, "ngram_rank")
    totals = counts.groupBy(by).agg(F.sum("occurrences").alias("total"))
    share = (col("occurrences") / col("total")).alias("share")
    return join_lookup(top_k, totals, [by]).select(
        by, "ngram_rank", "ngram", "occurrences", share
    )


def ngram_statistics_by_size(
    df: DataFrame, text_col: str = "line", max_n: int = 5
) -> DataFrame:
    """Compute total, distinct and singleton n-gram counts and entropy for each n up to ``max_n``.

    Only the longest n-gram at each position is extracted from the text. Shorter n-grams are its prefixes, so
    their counts are derived from the aggregated counts.
    """
    longest_counts = (
        explode_ngrams(df.select(text_col), text_col, max_n, shortest=1)
        .groupBy("ngram")
        .count()
    )
    counts = (
        longest_counts.withColumn("n", explode(sequence(lit(1), length("ngram"))))
        .groupBy("n", left("ngram", "n"))
        .agg(F.sum("count").alias("count"))
    )
    total = F.sum("count")
    return counts.groupBy("n").agg(
        total.alias("occurrences"),
        count("*").alias("distinct_ngrams"),
        count_if(col("count") == 1).alias("singletons"),
        ((total * log2(total) - F.sum(col("count") * log2("count"))) / total).alias(
            "entropy_bits"
        ),
    )


def frequent_substrings(
    df: DataFrame,
    text_col: str = "line",
    min_lines: int = 5,
    min_share: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Find maximal frequent substrings: frequent n-grams of any length not contained in a longer frequent one.

    A substring is frequent if it occurs in at least ``min_lines`` rows and ``min_share`` of the non-null rows.
    """
    text_counts = stage(
        df.dropna(subset=text_col)
        .groupBy(col(text_col).alias("text"))
        .agg(count("*").alias("weight"))
    )
    row_count = text_counts.agg(F.sum("weight")).first()[0] or 0
    substrings = maximal_frequent_substrings(
        repartition_if_small(text_counts, "text"),
        max(min_lines, ceil(row_count * min_share)),
    )
    return substrings.select(
        col("substring").alias("ngram"),
        length("substring").alias("n"),
        col("weight").alias("line_count"),
    )
