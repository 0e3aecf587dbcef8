"""Tests for physical plans: scans, shuffles, predicate pushdown, column pruning and JVM-only execution."""

import re

import pytest

from logtally.catalog import QUERIES
from tests.helpers import get_executed_plan

# Maximum number of shuffles allowed for each single-query, single-scan job.
EXPECTED_SHUFFLE_COUNTS = {
    "parse_access_log": 0,
    "parse_combined_log": 0,
    "hits_for_path_prefix": 1,
    "hits_for_client": 1,
    "hits_by_method": 1,
    "most_hit_path": 1,
    "most_active_client": 1,
    "hits_for_status": 1,
    "bytes_on_date": 1,
    "top_clients_with_bytes": 1,
    "bytes_on_date_with_status": 1,
    "skipped_lines_by_job": 1,
    "daily_traffic": 2,
    "top_paths_per_day": 2,
    "directory_totals": 2,
    "query_parameter_usage": 2,
    "referrer_host_traffic": 2,
    "monthly_peak_bandwidth": 2,
    "resource_status_history": 2,
    "error_spike_days": 2,
    "client_sessions": 2,
    "not_found_path_ngrams": 2,
    "next_page_prediction": 2,
    "approx_heavy_paths": 2,
    "approx_size_quantiles": 2,
    "traffic_cube": 3,
    "top_downloaders_per_month": 3,
    "client_peak_rates": 3,
    "rolling_active_clients": 4,
    "client_retention_cohorts": 4,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plan_has_single_scan_bounded_shuffles_and_no_python_udfs(
    spark, medium_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, medium_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange ") <= EXPECTED_SHUFFLE_COUNTS[name]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    assert name.startswith("parse_") or "ReadSchema: struct<line:string>" in plan


@pytest.mark.parametrize(
    "name", ["most_hit_path", "most_active_client", "top_clients_with_bytes"]
)
def test_rankings_use_per_partition_top_k(spark, small_dir, name):
    assert "TakeOrderedAndProject" in get_executed_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    "name",
    ["hits_for_path_prefix", "hits_for_client", "hits_for_status", "bytes_on_date"],
)
def test_selective_queries_push_down_raw_line_filters(spark, medium_dir, name):
    assert re.search(
        r"PushedFilters: \[[^\]]*StringContains\(line,",
        get_executed_plan(QUERIES[name](spark, medium_dir)),
    )


@pytest.mark.parametrize(
    "name", ["parse_access_log", "traffic_cube", "client_sessions"]
)
def test_line_is_split_once_for_all_fields(spark, small_dir, name):
    assert (
        len(
            re.findall(
                r'split\(line#\d+, "',
                get_executed_plan(QUERIES[name](spark, small_dir)),
            )
        )
        == 1
    )


def test_unused_fields_are_not_parsed(spark, small_dir):
    assert "split(" not in get_executed_plan(
        QUERIES["most_active_client"](spark, small_dir)
    )
