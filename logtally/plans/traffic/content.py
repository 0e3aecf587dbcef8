"""Traffic by requested content."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    left,
    length,
    lit,
    regexp_count,
    sequence,
    split,
    stack,
    substring_index,
    when,
)

from logtally.functions.arrays import bigint_array_literal
from logtally.functions.measures import (
    checked_bigint,
    max_by_weight,
    hits_and_bytes,
    sum_or_zero,
    sums,
    widen_integer,
)
from logtally.functions.periods import month_number, month_start
from logtally.functions.strings import text_after
from logtally.operators.joins import apply_bloom_filter, join_lookup
from logtally.operators.prefixes import longest_prefix_match, explode_prefixes
from logtally.operators.ranking import top_per_group
from logtally.operators.reuse import with_reuse_distance
from logtally.sources.access_log import filter_not_null, filter_parsed
from logtally.sources.scratch import stage

CACHE_CAPACITIES = (10, 100, 1_000, 10_000, 100_000, 1_000_000)


def top_paths_per_day(log: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` paths by hits for each day."""
    counts = (
        filter_not_null(log, "log_date", "path")
        .groupBy("log_date", "path")
        .agg(count("*").alias("hits"))
    )
    top_k = top_per_group(counts, ["log_date"], [desc("hits"), "path"], k, "hit_rank")
    return top_k.select("log_date", "hit_rank", "path", "hits")


def directory_totals(log: DataFrame) -> DataFrame:
    """Roll up hits, resources and bytes to every ancestor directory, aggregating by resource before exploding."""
    resources = (
        filter_not_null(log, "resource").groupBy("resource").agg(*hits_and_bytes())
    )
    depths = when(
        col("resource").startswith("/"),
        sequence(lit(1), regexp_count("resource", lit("/"))),
    )
    directory = concat(
        call_function("substring_index", col("resource"), lit("/"), col("depth")),
        lit("/"),
    )
    return (
        resources.withColumn("depth", explode(depths))
        .groupBy(directory.alias("directory"), "depth")
        .agg(*sums("hits"), count("*").alias("resource_count"), *sums("total_bytes"))
    )


def section_traffic(log: DataFrame, sections: DataFrame) -> DataFrame:
    """Aggregate hits, clients and bytes per section by longest prefix match. Unmatched paths get a null section.

    For each prefix it matches, a request counts +1 for that prefix's section and -1 for the parent prefix's.
    All but the longest match cancel out, so requests are aggregated per client without a shuffle by path.
    """
    valid_sections = sections.dropna(subset=["path_prefix", "section_name"])
    catch_all = log.sparkSession.range(1, numPartitions=1).select(lit(""), lit(None))
    prefixes = (
        valid_sections.select("path_prefix", "section_name")
        .union(catch_all)
        .groupBy("path_prefix")
    )
    parent_lookup_key = when(
        col("path_prefix") != "", left("path_prefix", length("path_prefix") - 1)
    )
    prefixes = prefixes.agg(F.min("section_name").alias("own")).withColumn(
        "shorter", parent_lookup_key
    )
    prefixes = stage(
        longest_prefix_match(
            prefixes, "shorter", valid_sections, "path_prefix", "section_name"
        )
    )
    parent_sign = when(col("path_prefix") != "", -1).otherwise(0)
    signed_sections = stack(lit(2), "own", lit(1), "section_name", parent_sign).alias(
        "section_name", "sign"
    )

    request_prefixes = explode_prefixes(
        filter_not_null(log, "path").select("path", "client_ip", "bytes"),
        "path",
        prefixes,
        "path_prefix",
    )
    candidates = apply_bloom_filter(
        request_prefixes.drop("path"), prefixes, "path_prefix"
    )
    return (
        join_lookup(
            candidates, prefixes.select("path_prefix", signed_sections), ["path_prefix"]
        )
        .groupBy("section_name", "client_ip")
        .agg(
            F.sum("sign").alias("hits"),
            F.sum(col("sign") * widen_integer(coalesce("bytes", lit(0)))).alias(
                "bytes"
            ),
        )
        .filter(col("hits") > 0)
        .groupBy("section_name")
        .agg(
            *sums("hits"),
            count("*").alias("client_count"),
            checked_bigint(F.sum("bytes")).alias("total_bytes"),
        )
    )


def trending_resources(log: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` growing resources by month-over-month ratio of hits.

    Add-one smoothing of both counts keeps the ratio finite for new resources. A month that follows one
    with no traffic has no baseline and is excluded.
    """
    previous_month_window = (
        Window.partitionBy("resource")
        .orderBy(month_number("log_month"))
        .rangeBetween(-1, -1)
    )
    growth = (
        filter_not_null(log, "log_date", "resource")
        .groupBy(month_start("log_date").alias("log_month"), "resource")
        .agg(count("*").alias("hits"))
        .withColumn(
            "previous_hits", coalesce(F.sum("hits").over(previous_month_window), lit(0))
        )
        .withColumn("growth", (col("hits") + 1) / (col("previous_hits") + 1))
    )
    order_by = [desc("growth"), desc("hits"), "resource"]
    top_k = stage(top_per_group(growth, ["log_month"], order_by, k, "growth_rank"))
    months_with_baseline = top_k.select(add_months("log_month", 1).alias("log_month"))
    return (
        top_k.filter(col("growth") > 1)
        .join(months_with_baseline, "log_month", "left_semi")
        .select(
            "log_month", "growth_rank", "resource", "hits", "previous_hits", "growth"
        )
    )


def repeated_downloads(log: DataFrame) -> DataFrame:
    """Count the repeated downloads and bytes per resource that a browser cache would have saved.

    A repeat is a successful GET of a path that the client already downloaded at the same size on the same day.
    Redelivered log lines are deduplicated by ``line_id`` and do not count as repeats.
    """
    is_download = (
        (col("method") == "GET") & (col("status") == "200") & (col("bytes") > 0)
    )
    download_count = col("copies")
    return (
        filter_not_null(filter_parsed(log, is_download), "path", "log_date")
        .groupBy("resource", "query_string", "client_ip", "log_date", "bytes")
        .agg(count_distinct("line_id").alias("copies"))
        .groupBy("resource")
        .agg(
            F.sum(download_count).alias("downloads"),
            F.sum(download_count * col("bytes")).alias("total_bytes"),
            F.sum(download_count - 1).alias("repeats"),
            F.sum((download_count - 1) * col("bytes")).alias("repeated_bytes"),
        )
        .filter(col("repeats") > 0)
    )


def parameter_usage(log: DataFrame) -> DataFrame:
    """Return the occurrences, distinct value count and most frequent value per resource and query parameter."""
    query_params = log.select(
        "resource", explode(split("query_string", "&")).alias("piece")
    )
    name = substring_index("piece", "=", 1).alias("parameter_name")
    value = coalesce(text_after("piece", "="), lit("")).alias("value")
    return (
        query_params.filter(col("piece") != "")
        .groupBy("resource", name, value)
        .count()
        .groupBy("resource", "parameter_name")
        .agg(
            F.sum("count").alias("occurrences"),
            count("*").alias("value_count"),
            max_by_weight("value", "count").alias("top_value"),
        )
    )


def cache_hit_curve(
    log: DataFrame, capacities: Collection[int] = CACHE_CAPACITIES
) -> DataFrame:
    """Compute the requests and bytes that an LRU cache of paths would have served at each capacity.

    A request is a cache hit if its reuse distance (the number of distinct other paths requested since the last
    request for its path) is below the capacity. Computing the distances once covers all capacities without
    simulating a cache. Each ``line_id`` counts once.
    """
    is_served = (
        (col("method") == "GET") & (col("status") == "200") & (col("bytes") >= 0)
    )
    requests = filter_not_null(filter_parsed(log, is_served), "request_time", "path")
    order_by = ["request_time", "line_id"]
    is_hit = col("distance") < col("capacity")
    return (
        with_reuse_distance(
            requests.select(*order_by, "path", "bytes").distinct(), "path", order_by
        )
        .withColumn("capacity", explode(bigint_array_literal(sorted(set(capacities)))))
        .groupBy("capacity")
        .agg(
            count("*").alias("requests"),
            F.sum("bytes").alias("total_bytes"),
            count_if(is_hit).alias("cache_hits"),
            sum_or_zero(when(is_hit, col("bytes"))).alias("saved_bytes"),
        )
    )
