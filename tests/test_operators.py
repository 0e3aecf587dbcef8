"""Tests that the generic operators return exact results and avoid partition skew from hot keys."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    lead,
    length,
    lit,
    spark_partition_id,
    when,
)

from logtally.operators import ordering
from logtally.operators.joins import (
    apply_bloom_filter,
    find_hot_keys,
    join_lookup,
    with_group_totals,
)
from logtally.operators.prefixes import longest_prefix_match
from logtally.operators.ranking import top_per_group
from logtally.sources.scratch import stage, staged_size
from logtally.sources.sizing import estimate_stored_bytes
from tests.helpers import (
    disable_broadcast_and_coalescing,
    assert_same_rows,
    get_executed_plan,
    collect_sorted,
)
from tests.invented import make_df


def make_skewed_df(spark, num_rows=60_000):
    """Build a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(num_rows).withColumn("key", key)


def get_largest_partition_fraction(df):
    sizes = [
        size
        for _, size in collect_sorted(
            df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, how):
    skewed_df = make_skewed_df(spark, 6_000)
    lookup_df = make_df(
        spark,
        [(key, str(key)) for key in (None, *range(0, 6_000, 2))],
        "key bigint, name string",
    )
    broadcast_join_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    expected = collect_sorted(broadcast_join_df)
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_join_df)
    assert len(expected) == {"left": 6_000, "left_anti": 1_000}.get(how, 5_000)
    with disable_broadcast_and_coalescing(spark):
        assert_same_rows(join_lookup(skewed_df, lookup_df, ["key"], how), expected)


def test_large_lookup_distributes_hot_keys_across_partitions(spark):
    with disable_broadcast_and_coalescing(spark):
        joined_df = with_group_totals(
            make_skewed_df(spark), ["key"], count("*").alias("size")
        )
        assert get_largest_partition_fraction(joined_df) < 0.2
        assert collect_sorted(joined_df.groupBy("size").count()) == [
            (1, 20_000),
            (20_000, 40_000),
        ]


def test_salting_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 60_000, 1, 64).select(
        (col("id") / 60_000).cast("bigint").alias("key")
    )
    with disable_broadcast_and_coalescing(spark):
        joined_df = join_lookup(duplicates_df, spark.range(10).toDF("key"), ["key"])
        assert (
            get_largest_partition_fraction(joined_df) < 0.35
            and joined_df.count() == 60_000
        )


def test_uniform_keys_are_not_salted(spark):
    df = spark.range(100_000).select((col("id") % 5_000).alias("key"))
    with disable_broadcast_and_coalescing(spark):
        assert find_hot_keys(df.groupBy("key").count()).count() == 0
        assert "Generate" not in get_executed_plan(
            join_lookup(df, spark.range(5_000).toDF("key"), ["key"])
        )


def test_hot_key_salt_count_is_proportional_to_row_count(spark):
    # Each hot key has 1/3 of the rows and each salt covers 1/4 of one of 8 partitions: ceil(32 / 3) = 11.
    assert collect_sorted(
        find_hot_keys(make_skewed_df(spark).groupBy("key").count())
    ) == [(None, 11), (0, 11)]


def test_expensive_join_input_is_computed_once(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    df = make_skewed_df(spark, 3_000).mapInArrow(count_rows, "id bigint, key bigint")
    with disable_broadcast_and_coalescing(spark):
        assert (
            len(
                collect_sorted(
                    join_lookup(df, spark.range(10).toDF("key"), ["key"], "left")
                )
            )
            == 3_000
        )
    assert rows_computed.value == 3_000


def test_large_lookup_with_small_compressed_size_is_not_broadcast(spark):
    lookup_df = stage(
        spark.range(30_000).select("id", concat(lit("/a" * 3_000), "id").alias("path"))
    )
    assert (
        estimate_stored_bytes(lookup_df) < 10 << 20
        and staged_size(lookup_df).bytes > 180_000_000
    )
    joined_df = join_lookup(spark.range(10**6), lookup_df, ["id"]).select(
        F.sum(length("path"))
    )
    assert "Broadcast" not in get_executed_plan(joined_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = stage(spark.range(0, 100_000, 50))
    matched_keys = {
        key
        for (key,) in collect_sorted(
            apply_bloom_filter(spark.range(100_000), keys_df, "id")
        )
    }
    assert matched_keys >= set(range(0, 100_000, 50)) and len(matched_keys) < 3_000


def test_row_numbers_and_running_sums_span_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", str(n)]), n, rng.randrange(-5, 10**12))
        for n in range(3_000)
    ]
    df = make_df(spark, rows, "key string, id int, weight bigint")
    order_by = ["key", desc("id")]
    rows.sort(key=lambda row: (row[0], -row[1]))
    running_sums = list(accumulate(row[2] for row in rows))
    expected = [
        (*row, n, total, running_sums[-1])
        for n, (row, total) in enumerate(zip(rows, running_sums), 1)
    ]
    with disable_broadcast_and_coalescing(spark):
        assert_same_rows(ordering.with_running_sum(df, order_by, "weight"), expected)
        assert_same_rows(
            ordering.with_position(df, order_by), [row[:4] for row in expected]
        )


@pytest.mark.parametrize("before, after", [(0, 5), (9, 0), (3, 4), (40, 40)])
def test_window_in_blocks_matches_native_window(spark, monkeypatch, before, after):
    monkeypatch.setattr(ordering, "BLOCK_SIZE", 8)
    df = (
        spark.range(-300, 300)
        .filter(F.hash("id") > 0)
        .withColumn("key", col("id") % 2 == 0)
    )

    def build_rolling_sum(window):
        return {"total": F.sum("id").over(window.rangeBetween(-before, after))}

    expected_df = df.withColumns(
        build_rolling_sum(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        ordering.window_in_blocks(
            df, ["key"], "id", build_rolling_sum, before=before, after=after
        ),
        collect_sorted(expected_df),
    )


def test_window_in_blocks_distributes_single_group_across_partitions(spark):
    def build_lead_column(window):
        return {"next": lead("id").over(window)}

    with disable_broadcast_and_coalescing(spark):
        windowed_df = ordering.window_in_blocks(
            spark.range(10**6), [], "id", build_lead_column, after=1
        )
        assert get_largest_partition_fraction(windowed_df.dropna()) < 0.2


def test_top_per_group_limits_rows_before_shuffle(spark):
    top_df = top_per_group(make_skewed_df(spark), ["key"], [desc("id")], 2, "place")
    assert "Partial" in next(
        line
        for line in reversed(get_executed_plan(top_df).splitlines())
        if "WindowGroupLimit" in line
    )


def test_longest_prefix_match_breaks_ties_by_smallest_label(spark):
    texts_df = make_df(
        spark, [("abc",), ("ab",), ("a",), ("",), ("😀x",), (None,)], "text string"
    )
    prefixes_df = make_df(
        spark,
        [("ab", "y"), ("ab", "x"), ("abcd", "long"), ("", "any"), ("😀", "e")],
        "p string, l string",
    )
    expected = [
        ("abc", "x"),
        ("ab", "x"),
        ("a", "any"),
        ("", "any"),
        ("😀x", "e"),
        (None, None),
    ]
    assert_same_rows(
        longest_prefix_match(texts_df, "text", prefixes_df, "p", "l"), expected
    )
