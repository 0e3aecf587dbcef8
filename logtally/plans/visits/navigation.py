"""Graph metrics over the links that visitors followed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from logtally.operators.graphs import page_rank, shortest_paths
from logtally.sources.access_log import page_transitions, page_views
from logtally.sources.scratch import stage


def page_importance(log: DataFrame) -> DataFrame:
    """Compute the PageRank of every page, weighting each link by how often it was followed."""
    return page_rank(page_transitions(log)).toDF("page", "importance")


def click_depth(log: DataFrame, home: str = "/") -> DataFrame:
    """Return each known page's shortest click distance from ``home`` and its predecessor; null if unreachable."""
    views = page_views(log).select(
        col("referring_page").alias("source"), col("resource").alias("target")
    )
    edges = stage(views.distinct())
    pages = (
        edges.select(explode(array("source", "target")).alias("node"))
        .dropna()
        .distinct()
    )
    return pages.join(shortest_paths(edges, home), "node", "full").select(
        col("node").alias("page"), "depth", col("via").alias("via_page")
    )
