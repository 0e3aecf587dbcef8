"""Tests that approximate queries and samples stay within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, date_add, lit

from logtally.catalog import QUERIES
from logtally.operators.sketches import CountMin, frequent_items, quantiles
from logtally.plans.estimates import summaries
from logtally.plans.ingest.sampling import sample_clients
from logtally.sources.access_log import read_log
from tests.brute_force import ngrams, parsed_rows, read_table_rows
from tests.helpers import assert_same_rows, collect_sorted
from tests.invented import make_df


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def dated_rows(data_dir):
    return [row for row in parsed_rows(data_dir) if row.log_date]


def assert_heavy_hitters(actual, counts, inverse_support):
    threshold = counts.total() / inverse_support
    estimates = dict(actual)
    assert len(estimates) == len(actual)
    assert {
        item for item, count in counts.items() if count >= threshold
    } <= estimates.keys()
    for item, estimate in actual:
        assert threshold / 2 <= counts[item] <= estimate <= counts[item] + threshold / 2


def assert_near_rank(value, sorted_values, quantile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    size = len(sorted_values)
    assert (
        min_rank <= max_rank
        and min_rank - size / 100 - 1 <= quantile * size <= max_rank + size / 100 + 1
    )


def test_distinct_clients(spark, data_dir):
    clients_by_period = defaultdict(set)
    for row in dated_rows(data_dir):
        day = row.log_date
        for period in {
            "day": day,
            "month": day.replace(day=1),
            "year": day.replace(month=1, day=1),
        }.items():
            clients_by_period[period].add(row.client_ip)
    actual = {
        (period, start): n
        for period, start, n in collect_sorted(
            QUERIES["approx_distinct_clients"](spark, data_dir)
        )
    }
    assert actual == pytest.approx(
        {period: len(clients) for period, clients in clients_by_period.items()},
        rel=0.05,
        abs=2,
    )


def test_daily_sketches_estimate_distinct_clients_over_date_range(spark, tmp_path):
    day = date_add(lit(date(2021, 1, 1)), (col("id") / 100_000).cast("int"))
    log_df = spark.range(500_000).select(
        day.alias("log_date"), (col("id") % 250_000).cast("string").alias("client_ip")
    )
    sketch_dir = tmp_path / "days"
    summaries.save_daily_clients(log_df, str(sketch_dir))
    (estimate,) = summaries.clients_between(
        spark, str(sketch_dir), date(2021, 1, 2), date(2021, 1, 4)
    ).first()
    assert estimate == pytest.approx(250_000, rel=0.05)
    assert sum(path.stat().st_size for path in sketch_dir.iterdir()) < 200_000


def test_heavy_paths(spark, data_dir):
    counts_by_month = defaultdict(Counter)
    for row in dated_rows(data_dir):
        if row.path is not None:
            counts_by_month[row.log_date.replace(day=1)][row.path] += 1
    actual = collect_sorted(QUERIES["approx_heavy_paths"](spark, data_dir))
    assert {row[0] for row in actual} <= counts_by_month.keys()
    for month, counts in counts_by_month.items():
        assert_heavy_hitters(
            [row[1:] for row in actual if row[0] == month], counts, 100
        )


def test_frequent_ngrams(spark, data_dir):
    counts = Counter(
        ngram
        for row in read_table_rows(data_dir, "text_lines")
        for ngram in ngrams(row.line, 6)
    )
    assert_heavy_hitters(
        collect_sorted(QUERIES["approx_frequent_ngrams"](spark, data_dir)),
        counts,
        5_000,
    )


def test_frequent_items_includes_items_at_threshold_with_long_tail(spark):
    items = [f"at{n}" for n in range(10)] * 1_000 + [
        f"below{n}" for n in range(10)
    ] * 499
    items += [f"rare{n % 40_000}" for n in range(100_000 - len(items))]
    random.Random(0).shuffle(items)
    df = make_df(spark, [(item,) for item in items], "item string").repartition(20)
    assert_heavy_hitters(
        collect_sorted(frequent_items(df, "item", 100)), Counter(items), 100
    )


def test_client_hits(spark, data_dir):
    hits = Counter(
        row.client_ip for row in parsed_rows(data_dir) if row.client_ip is not None
    )
    actual = collect_sorted(QUERIES["approx_client_hits"](spark, data_dir))
    watched_clients = {
        row.client_ip for row in read_table_rows(data_dir, "watched_clients")
    } - {None}
    assert [row[0] for row in actual] == sorted(watched_clients)
    errors = [estimate - hits[client] for client, estimate in actual]
    assert min(errors) >= 0
    assert (
        sum(error > math.ceil(hits.total() / 50_000) for error in errors)
        <= len(actual) / 100
    )


def test_count_min_sketch_with_collisions_stays_small_and_never_undercounts(spark):
    sketch = CountMin.for_error(share_of_rows=0.01, chance=0.01)
    df = spark.range(50_000).select((col("id") % 10_000).alias("item"))
    counters_df = sketch.summarise(df, "item")
    estimates = [
        n
        for _, n in collect_sorted(sketch.estimate(counters_df, df.distinct(), "item"))
    ]
    assert counters_df.count() <= sketch.width * sketch.depth < 10_000
    assert 5 <= min(estimates) and max(estimates) <= 5 + 500


def test_size_quantiles(spark, data_dir):
    sizes_by_day = defaultdict(list)
    for row in dated_rows(data_dir):
        if row.bytes is not None:
            sizes_by_day[row.log_date].append(row.bytes)
    actual = collect_sorted(QUERIES["approx_size_quantiles"](spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (day, len(values)) for day, values in sizes_by_day.items()
    )
    for day, _, *values in actual:
        assert values == sorted(values)
        for value, quantile in zip(values, (0.5, 0.95, 0.99)):
            assert_near_rank(value, sorted(sizes_by_day[day]), quantile)


def test_quantiles_of_many_values_beyond_double_precision(spark):
    values = range(2**60 + 1, 2**60 + 1_000_001, 2)
    df = spark.range(values.start, values.stop, 2, 16).withColumn("group", lit(1))
    _, count, estimates = quantiles(df, "id", [0.5, 0.99], ["group"]).first()
    assert count == len(values)
    for value, quantile in zip(estimates, (0.5, 0.99)):
        assert_near_rank(value, values, quantile)


def test_sample_contains_all_lines_for_ten_percent_of_clients(spark, data_dir):
    rows = parsed_rows(data_dir)
    sample_df = QUERIES["sample_log_by_client"](spark, data_dir)
    sampled_clients = {row[1] for row in collect_sorted(sample_df)}
    num_clients = len({row.client_ip for row in rows} - {None})
    assert None not in sampled_clients and abs(
        len(sampled_clients) - num_clients / 10
    ) <= 1.5 * math.sqrt(num_clients)
    assert_same_rows(
        sample_df,
        [
            (row.line_id, row.client_ip, row.line)
            for row in rows
            if row.client_ip in sampled_clients
        ],
    )


def test_sample_depends_only_on_client_and_seed(spark, medium_dir):
    def get_sampled_clients(df, seed):
        return set(
            collect_sorted(sample_clients(df, seed=seed).select("client_ip").distinct())
        )

    log_df = read_log(spark, medium_dir)
    assert (
        get_sampled_clients(log_df, 1)
        == get_sampled_clients(log_df.select("client_ip").distinct().repartition(3), 1)
        != get_sampled_clients(log_df, 2)
    )
