"""Identity resolution: group client IPs that share authenticated user accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from logtally.functions.measures import sums
from logtally.operators.graphs import with_component
from logtally.operators.joins import join_lookup, with_group_totals
from logtally.sources.scratch import stage


def identity_groups(log: DataFrame) -> DataFrame:
    """Return each client with the ID, size and total hits of its identity group.

    A group is a connected component of IPs linked by shared accounts, identified by its minimum IP. Linking
    each of an account's IPs to the account's minimum IP gives the same components as linking every pair.
    """
    client_user_counts = stage(
        log.filter(col("client_ip") != "").groupBy("client_ip", "user_name").count()
    )
    user_ips = client_user_counts.dropna(subset="user_name").select(
        "user_name", col("client_ip").alias("source")
    )
    edges = join_lookup(
        user_ips,
        user_ips.groupBy("user_name").agg(F.min("source").alias("target")),
        ["user_name"],
    )
    return with_group_totals(
        with_component(
            client_user_counts.groupBy("client_ip").agg(*sums("count")),
            "client_ip",
            edges,
        ),
        ["component"],
        F.min("client_ip").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("count").alias("group_hits"),
    ).select("client_ip", "group_id", "group_size", "group_hits")
