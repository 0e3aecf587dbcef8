"""Tests for Pfair source mixing against a sequential reference scheduler and the Pfair lag bound."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest
from pyspark.sql.functions import col, when

from logtally.llm import mixing
from tests.helpers import disable_broadcast_and_coalescing, collect_sorted
from tests.invented import make_df
from tests.llm.samples import (
    assert_no_python_udfs,
    collect_records,
    with_conflicting_columns,
)


def make_sources_df(spark, doc_counts):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_df(spark, list(enumerate(sources)), "doc_id bigint, source string")


def earliest_deadline_first(shares, num_slots):
    slot_counts = Counter()
    for slot in range(num_slots):
        released = [
            source
            for source in sorted(shares)
            if floor(slot_counts[source] / shares[source]) <= slot
        ]
        source = min(
            released, key=lambda name: ceil((slot_counts[name] + 1) / shares[name])
        )
        slot_counts[source] += 1
        yield source


def test_every_prefix_is_within_one_block_of_target_shares(spark):
    # Sorting by deadline alone would let the high-weight source run several blocks ahead of the many low-weight ones.
    weights = {"heavy": 50, "mid": 19, **{f"light{n}": 3 for n in range(10)}, "rare": 1}
    shares = {source: Fraction(weight, 100) for source, weight in weights.items()}
    docs = make_sources_df(
        spark, {source: 9 * weight for source, weight in weights.items()} | {"mid": 500}
    )
    with disable_broadcast_and_coalescing(spark):
        schedule = mixing.schedule_sources(docs, weights, block_size=3)
        assert_no_python_udfs(schedule)
        rows = collect_records(schedule)
    assert (
        len({(row["slot"], row["offset"]) for row in rows}) == len(rows) == docs.count()
    )
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    source_by_slot = dict(
        sorted((row["slot"], row["source"]) for row in rows if row["in_mix"])
    )
    assert source_by_slot == dict(enumerate(earliest_deadline_first(shares, 300)))
    slot_counts = Counter()
    for slot, source in source_by_slot.items():
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )


def test_downsamples_only_the_oversized_source(spark):
    docs = with_conflicting_columns(
        make_sources_df(spark, {"hot": 1_600, "a": 200, "b": 198, None: 1, "": 1}),
        "slot place row size",
    )
    schedule = mixing.balance_sources(docs)
    mixed_rows = collect_records(mixing.apply_schedule(docs, schedule))
    doc_counts = Counter(row["source"] for row in mixed_rows)
    assert doc_counts.pop("hot") == pytest.approx(800, abs=12) and doc_counts == {
        "a": 200,
        "b": 198,
        None: 1,
        "": 1,
    }
    assert list(mixed_rows[0]) == docs.columns
    positions = collect_sorted(
        schedule.filter("in_mix").select("slot", "offset", "doc_id")
    )
    assert [row["doc_id"] for row in mixed_rows] == [doc_id for *_, doc_id in positions]


@pytest.mark.parametrize("others", [1_000, 4_000])
def test_every_source_meets_its_target_at_high_cardinality(spark, others):
    source = when(
        col("id") < 40 * others, (col("id") % others).cast("string")
    ).otherwise("hot")
    docs = spark.range(60 * others).select(
        col("id").alias("doc_id"), source.alias("source")
    )
    rows = collect_records(mixing.balance_sources(docs))
    doc_counts = Counter(row["source"] for row in rows if row["in_mix"])
    hot_count = doc_counts.pop("hot")
    assert sum(doc_counts.values()) == 40 * others
    assert hot_count == ceil((20 * others * 60 * others / (others + 1)) ** 0.5)
    assert len({(row["slot"], row["offset"]) for row in rows}) == 60 * others
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)


@pytest.mark.parametrize("budget", [None, 1_000])
def test_quota_rounding_does_not_affect_mix_composition(spark, budget):
    docs = make_sources_df(spark, {"a": 900, "b": 340, "c": 900})
    schedule = mixing.schedule_sources(
        docs, {"a": 0.59, "b": 0.34, "c": 0.07}, budget=budget, period=10
    )
    assert collect_sorted(schedule.filter("in_mix").groupBy("source").count()) == [
        ("a", 590),
        ("b", 340),
        ("c", 70),
    ]


def test_long_queue_is_scheduled_earliest_deadline_first(spark):
    weights = {"heavy": 150, **{f"light{n}": 1 + n % 3 for n in range(150)}}
    shares = {source: Fraction(weight, 450) for source, weight in weights.items()}
    schedule = mixing.schedule_sources(make_sources_df(spark, weights), weights)
    assert dict(collect_sorted(schedule.select("slot", "source"))) == dict(
        enumerate(earliest_deadline_first(shares, 450))
    )


def test_handles_size_column_duplicate_rows_null_ids_and_unweighted_sources(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", 10),
        (2, "b", None),
        (3, "other", 5),
        (4, "zero", 5),
    ]
    docs = make_df(spark, rows, "doc_id bigint, source string, tokens int")
    schedule = mixing.schedule_sources(
        docs, {"a": 1, "b": 1, "zero": 0}, 20, budget=40, size=col("tokens")
    )
    assert collect_sorted(schedule.select("source", "slot", "offset", "in_mix")) == [
        ("a", 0, 0, True),
        ("a", 0, 10, True),
        ("a", 2, 0, False),
        ("b", 1, 0, True),
        ("other", None, None, False),
        ("zero", None, None, False),
    ]


def test_allocate_quotas():
    assert mixing.allocate_quotas({"a": 0.5, "b": 1 / 3, None: 1 / 6}) == {
        None: 1,
        "a": 3,
        "b": 2,
    }
    assert mixing.allocate_quotas({"a": 10**9, "b": 1}, period=10) == {"a": 9, "b": 1}
    with pytest.raises(ValueError):
        mixing.allocate_quotas({"a": 1, "b": 1, "c": 1}, period=2)


def test_empty_input_returns_no_rows(spark):
    docs = make_sources_df(spark, {})
    assert (
        collect_sorted(mixing.apply_schedule(docs, mixing.balance_sources(docs))) == []
    )
