"""Score paths by their character n-grams. Each distinct path is tokenised once, regardless of its hit count."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_replace,
    substring,
)

from logtally.functions.measures import sums
from logtally.functions.ngrams import ngrams
from logtally.operators.joins import apply_bloom_filter, join_lookup
from logtally.operators.ngrams import explode_ngrams
from logtally.plans.models import classifier
from logtally.sources.access_log import filter_not_null, parse_log
from logtally.sources.scratch import stage
from logtally.sources.sizing import repartition_if_small

PROBE_NGRAM_SIZES = (2, 3, 4)
PROBE_NUM_FEATURES = 1 << 16


def _with_ngrams(paths: DataFrame) -> DataFrame:
    """Add each path's n-grams after padding its ends and replacing numbers with 0, since IDs carry no signal."""
    padded_path = concat(lit(" "), regexp_replace("path", r"\d+", "0"), lit(" "))
    return paths.withColumn(
        "terms", concat(*(ngrams(padded_path, n) for n in PROBE_NGRAM_SIZES))
    )


def count_labels_per_path(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Count training labels per path. Only lines that pass a Bloom filter of the labelled IDs are parsed and joined."""
    label_counts = stage(
        classifier.count_training_labels(labels, "line_id", "is_probe")
    )
    candidates = parse_log(
        apply_bloom_filter(log.select("line_id", "line"), label_counts, "line_id")
    )
    # Rows with the same ID are duplicates, so partial aggregation reduces even a hot key to one row per task before the shuffle.
    lines = (
        filter_not_null(candidates, "path")
        .groupBy("line_id")
        .agg(F.min("path").alias("path"))
    )
    return (
        lines.join(label_counts.hint("merge"), "line_id")
        .groupBy("path")
        .agg(*sums("yes", "no"))
    )


def train_probe_model(log: DataFrame, labels: DataFrame, model_dir: str) -> None:
    """Train the probe classifier on the paths of labelled lines, excluding the holdout set, and save it."""
    paths = count_labels_per_path(log, labels)
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=PROBE_NUM_FEATURES,
        binary=True,
    )
    classifier.train(_with_ngrams(paths).drop("path"), hashing_tf, 0.3, model_dir)


def score_paths(log: DataFrame, model_dir: str) -> DataFrame:
    """Return each path's hits and its ``probe_score`` from 0 to 1, using the saved model."""
    paths = stage(
        filter_not_null(log, "path").groupBy("path").agg(count("*").alias("hits"))
    )
    return classifier.score(
        _with_ngrams(repartition_if_small(paths, "path")), model_dir, "probe_score"
    ).drop("terms")


def score_path_anomalies(log: DataFrame, n: int = 3) -> DataFrame:
    """Compute the mean surprisal, in bits per character, of each path with at least ``n`` characters.

    Uses a smoothed character n-gram language model trained on the paths that were served with
    status 200. It is unsupervised, so it can also flag previously unseen types of probes.
    """
    paths = stage(
        filter_not_null(log, "path")
        .groupBy("path")
        .agg(count("*").alias("hits"), count_if(col("status") == "200").alias("served"))
        .withColumn("path_id", monotonically_increasing_id())
    )
    path_ngrams = explode_ngrams(
        repartition_if_small(paths, "path_id").select("path_id", "served", "path"),
        "path",
        n,
    )
    path_ngrams = stage(
        path_ngrams.groupBy("path_id", "served", "ngram").agg(count("*").alias("times"))
    )
    occurrences = F.sum(col("served") * col("times")).alias("occurrences")
    counts = stage(
        path_ngrams.groupBy("ngram").agg(occurrences, count("*").alias("count"))
    )
    alphabet_size = (
        counts.filter(col("occurrences") > 0)
        .select(substring("ngram", -1, 1))
        .distinct()
        .count()
    )
    # Window partitions stay small: each context has at most one row per character.
    context_total = F.sum("occurrences").over(
        Window.partitionBy(substring("ngram", 1, n - 1))
    )
    surprisal = log2(
        (context_total + alphabet_size + 1) / (col("occurrences") + 1)
    ).alias("bits")
    scores = (
        join_lookup(
            path_ngrams.drop("served"),
            counts.select("ngram", surprisal),
            ["ngram"],
            counts=counts,
        )
        .groupBy("path_id")
        .agg(
            (F.sum(col("bits") * col("times")) / F.sum("times")).alias("surprise_bits")
        )
    )
    return paths.join(scores, "path_id").select("path", "hits", "surprise_bits")
