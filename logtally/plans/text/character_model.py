"""Character-level n-gram language model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, length, substring

from logtally.plans.text.counts import ngram_counts
from logtally.sources.reports import new_output
from logtally.sources.scratch import stage


def next_char_counts(counts: DataFrame) -> tuple[DataFrame, int]:
    """Split counted n-grams into ``context`` and ``next_char``, and add each context's ``context_total``.

    Also returns the alphabet size (the number of distinct next characters), which bounds the rows per context.
    """
    split_counts = counts.withColumns(
        {
            "context": left("ngram", length("ngram") - 1),
            "next_char": substring("ngram", -1, 1),
        }
    )
    transitions = stage(
        split_counts.withColumn(
            "context_total", F.sum("occurrences").over(Window.partitionBy("context"))
        )
    )
    return transitions, transitions.select("next_char").distinct().count()


def train_character_model(lines: DataFrame, output_dir: str, n: int = 3) -> DataFrame:
    """Write each character's ``probability`` given the previous ``n - 1`` to Parquet, and return the saved table.

    Add-one (Laplace) smoothing reserves probability mass for characters never observed after a context.
    """
    transitions, alphabet_size = next_char_counts(ngram_counts(lines, n=n))
    probability = (col("occurrences") + 1) / (col("context_total") + alphabet_size)
    model = transitions.select(
        "context", "next_char", "occurrences", probability.alias("probability")
    )
    with new_output(lines.sparkSession, output_dir) as staging_dir:
        model.write.parquet(staging_dir)
    return lines.sparkSession.read.schema(model.schema).parquet(output_dir)
