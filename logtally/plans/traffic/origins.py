"""Traffic by origin: networks, referrers and user agents."""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, when

from logtally.functions.addresses import ipv4_to_bits, cidr_prefix_bits
from logtally.functions.log_fields import DEFAULT_SITE
from logtally.functions.measures import max_by_weight, hits_and_bytes, sums
from logtally.functions.periods import month_start
from logtally.functions.strings import ascii_lower, regexp_extract_or_null
from logtally.operators.joins import with_group_totals
from logtally.operators.prefixes import longest_prefix_match
from logtally.sources.access_log import filter_not_null, page_views
from logtally.sources.scratch import stage


def network_traffic(log: DataFrame, cidr_blocks: DataFrame) -> DataFrame:
    """Aggregate hits, clients and bytes per network by longest IPv4 prefix. Unmatched clients get a null name."""
    clients = stage(
        filter_not_null(log, "client_ip").groupBy("client_ip").agg(*hits_and_bytes())
    )
    clients = clients.withColumn("bits", ipv4_to_bits(col("client_ip")))
    prefixes = cidr_blocks.select(
        cidr_prefix_bits(col("cidr")).alias("bits"), "network_name"
    ).dropna()
    return (
        longest_prefix_match(clients, "bits", prefixes, "bits", "network_name")
        .groupBy("network_name")
        .agg(*sums("hits"), count("*").alias("client_count"), *sums("total_bytes"))
    )


def external_referrer_host(site: str = DEFAULT_SITE) -> Column:
    """Return the lowercase referrer host, or null if it is missing or is the site's own host."""
    return nullif(
        ascii_lower(regexp_extract_or_null("referrer", "^https?://([^/?#:]+)")),
        lit(urlsplit(site).hostname),
    )


def referrer_hosts(log: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Return the page views, distinct clients and top landing page per external referrer host."""
    host = col("referrer_host")
    referrals = filter_not_null(
        page_views(log).withColumn("referrer_host", external_referrer_host(site)),
        "referrer_host",
    )
    client_and_page_counts = referrals.groupingSets(
        [["referrer_host", "client_ip"], ["referrer_host", "resource"]],
        "referrer_host",
        "client_ip",
        "resource",
    ).count()
    return client_and_page_counts.groupBy(host).agg(
        F.sum(when(col("resource").isNotNull(), col("count"))).alias("views"),
        count("client_ip").alias("client_count"),
        max_by_weight("resource", "count").alias("top_page"),
    )


def agent_families(log: DataFrame) -> DataFrame:
    """Return monthly hits, bytes and share of hits per user agent family (the agent's first token)."""
    family = regexp_extract_or_null("agent", "^([^/ ]*)").alias("agent_family")
    totals = (
        filter_not_null(log, "log_date")
        .groupBy(month_start("log_date").alias("log_month"), family)
        .agg(*hits_and_bytes())
    )
    with_month_hits = with_group_totals(
        totals, ["log_month"], F.sum("hits").alias("month_hits")
    )
    return with_month_hits.select(
        *totals.columns, (col("hits") / col("month_hits")).alias("hit_share")
    )
