"""Entry points for the traffic jobs. Each reads its input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.traffic import clients, content, origins, routes, volume
from logtally.sources.access_log import read_log
from logtally.sources.tables import read_table


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hits, clients, 404s and bytes per day."""
    return volume.daily_traffic(read_log(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hits, clients and bytes for all combinations and subtotals of month, method and status."""
    return volume.traffic_cube(read_log(spark, data_dir))


def monthly_peak_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's peak five-minute interval and the 95th percentile used for bandwidth billing."""
    return volume.peak_bandwidth(read_log(spark, data_dir))


def weekly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by hour of the week, for maintenance scheduling and capacity planning."""
    return volume.weekly_profile(read_log(spark, data_dir))


def response_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, p95, p99 and maximum response size per status."""
    return volume.size_percentiles(read_log(spark, data_dir))


def client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by hits, with their bytes and cumulative share of traffic."""
    return clients.ranked_clients(read_log(spark, data_dir))


def top_downloaders_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three clients by bytes per month, each with its top resource."""
    return clients.top_downloaders(read_log(spark, data_dir))


def rolling_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's new clients and the clients active in the trailing 1, 7 and 30 days."""
    return clients.active_clients(read_log(spark, data_dir))


def client_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new clients."""
    return clients.retention_cohorts(read_log(spark, data_dir))


def watched_client_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the traffic of each watch-list entry's client during the entry's period."""
    return clients.watch_list_traffic(
        read_log(spark, data_dir), read_table(spark, data_dir, "watched_clients")
    )


def top_paths_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten paths by hits for each day."""
    return content.top_paths_per_day(read_log(spark, data_dir))


def directory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hits, resources and bytes per site directory, including all subdirectories."""
    return content.directory_totals(read_log(spark, data_dir))


def section_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per named site section, using the longest matching path prefix."""
    return content.section_traffic(
        read_log(spark, data_dir), read_table(spark, data_dir, "site_sections")
    )


def trending_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten resources by month-over-month growth in hits."""
    return content.trending_resources(read_log(spark, data_dir))


def repeated_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources that clients download again unchanged on the same day, with the bytes wasted."""
    return content.repeated_downloads(read_log(spark, data_dir))


def query_parameter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and value cardinality of each resource's query parameters."""
    return content.parameter_usage(read_log(spark, data_dir))


def route_template_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per inferred route template, with IDs and slugs replaced by placeholders."""
    return routes.route_templates(read_log(spark, data_dir))


def network_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per network operator, using each client's most specific CIDR block."""
    return origins.network_traffic(
        read_log(spark, data_dir), read_table(spark, data_dir, "address_blocks")
    )


def referrer_host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic and top landing page per external referrer host."""
    return origins.referrer_hosts(read_log(spark, data_dir))


def agent_family_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly traffic and share of hits per user agent family (browser, crawler or tool)."""
    return origins.agent_families(read_log(spark, data_dir))


def cache_hit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the requests and bytes that LRU caches of ten to a million paths would have served."""
    return content.cache_hit_curve(read_log(spark, data_dir))
