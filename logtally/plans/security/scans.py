"""Detect vulnerability scans from requests for missing resources."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, count_if, explode

from logtally.functions.measures import sums
from logtally.functions.ngrams import ngrams
from logtally.operators.joins import with_group_totals
from logtally.operators.similar_sets import cluster_similar_sets
from logtally.sources.access_log import filter_not_null


def scan_campaigns(
    log: DataFrame, min_resources: int = 10, min_similarity: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Assign a campaign to each client with 404s on at least ``min_resources`` distinct resources.

    A campaign is a connected component of these clients, where two are linked if their resource sets have a
    Jaccard similarity of at least ``min_similarity``. The campaign ID is its minimum client IP.
    """
    not_found = filter_not_null(log.filter(col("status") == "404"), "resource")
    members = not_found.select(
        col("client_ip").alias("owner"), col("resource").alias("item")
    ).distinct()
    scanners = cluster_similar_sets(members, min_similarity, min_resources).toDF(
        "client_ip", "resource_count", "component"
    )
    return with_group_totals(
        scanners,
        ["component"],
        F.min("client_ip").alias("campaign_id"),
        count("*").alias("campaign_size"),
    ).drop("component")


def not_found_ngrams(log: DataFrame, n: int = 4, min_not_found: int = 5) -> DataFrame:
    """Find path n-grams for which most requests return 404. Each distinct path is tokenized only once."""
    path_counts = (
        filter_not_null(log, "path", "status")
        .groupBy("path")
        .agg(
            count("*").alias("hits"),
            count_if(col("status") == "404").alias("not_found_hits"),
        )
    )
    hits = col("hits")
    not_found_hits = col("not_found_hits")
    return (
        path_counts.withColumn("ngram", explode(array_distinct(ngrams("path", n))))
        .groupBy("ngram")
        .agg(*sums("hits", "not_found_hits"))
        .filter((not_found_hits >= min_not_found) & (2 * not_found_hits > hits))
        .withColumn("not_found_share", not_found_hits / hits)
    )
