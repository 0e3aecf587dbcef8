"""Pairwise similarity between text corpora."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, sqrt

from logtally.operators.joins import join_unsalted
from logtally.operators.ordering import with_position
from logtally.plans.text.counts import ngram_counts
from logtally.sources.scratch import stage, staged_size


def corpus_similarity(lines: DataFrame, n: int = 3) -> DataFrame:
    """Compute the cosine similarity of n-gram count vectors and the shared n-gram count per pair of corpora.

    This is a sparse matrix product over pre-aggregated counts: an n-gram has one row per corpus that
    contains it, regardless of its frequency. Pairs with no shared n-grams get zeros.
    """
    counts = stage(ngram_counts(lines.dropna(subset="corpus"), n=n, by=["corpus"]))
    vectors = counts.select(
        "corpus", "ngram", col("occurrences").cast("double").alias("value")
    )
    norms = vectors.groupBy("corpus").agg(
        sqrt(F.sum(col("value") ** 2)).alias("length")
    )
    left, right = (
        vectors.toDF(f"corpus_{side}", "ngram", f"value_{side}") for side in "ab"
    )
    dot_products = (
        left.join(right, "ngram")
        .filter(col("corpus_a") < col("corpus_b"))
        .groupBy("corpus_a", "corpus_b")
        .agg(
            count("*").alias("shared_ngrams"),
            F.sum(col("value_a") * col("value_b")).alias("product"),
        )
    )
    pairs = join_unsalted(
        _corpus_pairs(norms), dot_products, ["corpus_a", "corpus_b"], "left"
    ).fillna(0)
    return pairs.select(
        "corpus_a",
        "corpus_b",
        "shared_ngrams",
        (col("product") / col("lengths")).alias("cosine"),
    )


def _corpus_pairs(norms: DataFrame) -> DataFrame:
    """Return each pair of corpora with the product of their norms, equi-joined on the second one's position."""
    norms = stage(norms)
    numbered = with_position(norms, ["corpus"])
    corpus_count = staged_size(norms).rows
    left, right = (
        numbered.toDF(f"corpus_{side}", f"length_{side}", "position") for side in "ab"
    )
    later_positions = explode(sequence(col("position") + 1, lit(corpus_count)))
    pairs = (
        left.filter(col("position") < corpus_count)
        .withColumn("position", later_positions)
        .join(right, "position")
    )
    return pairs.select(
        "corpus_a", "corpus_b", (col("length_a") * col("length_b")).alias("lengths")
    )
