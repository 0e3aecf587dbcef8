"""Entry points for the text jobs. Each reads its input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.text import character_model, counts, similarity, stored_counts
from logtally.sources.backfill import create_scratch_store, split_into_loads
from logtally.sources.reports import read_report
from logtally.sources.scratch import scratch_path
from logtally.sources.tables import read_repartitioned, read_table


def char_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each character bigram in the text."""
    return counts.ngram_counts(read_repartitioned(spark, data_dir, "text_lines"), n=2)


def write_ngram_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 3-gram counts as a sorted report and read it back as lines."""
    output_dir = scratch_path(spark, "ngram-report")
    counts.write_ngram_counts(
        read_repartitioned(spark, data_dir, "text_lines"), 3, output_dir
    )
    return read_report(spark, output_dir)


def top_ngrams_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent 3-grams per document language."""
    return counts.top_ngrams(
        read_repartitioned(spark, data_dir, "documents"), "text", by="lang"
    )


def ngram_size_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cardinality and entropy for 1-grams through 5-grams, as a guide to choosing n."""
    return counts.ngram_statistics_by_size(
        read_repartitioned(spark, data_dir, "text_lines")
    )


def merge_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored 3-gram counts incrementally, replaying the last load to exercise idempotency."""
    store = create_scratch_store(spark)
    loads = split_into_loads(
        read_repartitioned(spark, data_dir, "text_lines"), "added_on"
    )
    for load, lines in loads + loads[-1:]:
        stored_counts.upsert_ngram_counts(store, load, lines, n=3)
    return store.read(stored_counts.counts_table(3))


def corpus_ngram_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of 3-gram counts for each pair of corpora."""
    return similarity.corpus_similarity(
        read_repartitioned(spark, data_dir, "text_lines")
    )


def frequent_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximal substrings that occur in at least 1% of lines, and in no fewer than five."""
    return counts.frequent_substrings(read_table(spark, data_dir, "text_lines"))


def next_character_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and return a model of each character's probability given the previous two."""
    lines = read_repartitioned(spark, data_dir, "text_lines")
    return character_model.train_character_model(
        lines, scratch_path(spark, "character-model")
    )
