"""Tests comparing radix-partitioned exact deduplication with a group-by on the full text."""

import random
from collections import defaultdict

from pyspark.sql.functions import col

from logtally.llm import queries
from logtally.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import (
    disable_broadcast_and_coalescing,
    assert_same_rows,
    collect_sorted,
    run_sql,
)
from tests.llm.samples import make_documents, with_conflicting_columns

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_corpus_duplicates_match_reference_sql(spark, medium_dir):
    result_df = queries.exact_copies(spark, medium_dir)
    expected = run_sql(medium_dir, queries.EXACT_DUPLICATES_SQL)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, collect_sorted(expected))


def test_distinguishes_texts_differing_at_any_byte_under_skew(spark):
    rng, prefix = random.Random(0), "é" * 150_000
    texts = [
        None,
        "",
        "",
        " ",
        "a",
        "A",
        "a ",
        "\0",
        "\0\0",
        "é",
        "e\u0301",
        prefix + "a",
        prefix + "b",
        prefix + "a",
    ]
    texts += [
        "x" * offset + "y" + "x" * (1_099 - offset)
        for offset in (0, 2, 3, 4, 98, 99, 100, 1_099)
    ] * 2
    texts += ["".join(rng.choices("a😀", k=6)) for _ in range(370)] + [
        "x" * 1_100
    ] * 200
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text or ""].append(doc_id)
    expected = [
        (n, ids[-1], len(ids), n == ids[-1])
        for ids in ids_by_text.values()
        for n in ids
    ]
    with disable_broadcast_and_coalescing(spark):
        assert_same_rows(
            find_exact_duplicates(make_documents(spark, texts), first_digit=3).select(
                *DEDUP_COLUMNS
            ),
            expected,
        )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = make_documents(
        spark, ["a", "a", "a", "b", "c", "c"], [5, 5, None, None, 1, 2], lang=None
    )
    docs = with_conflicting_columns(docs, "row group rest digit count kept")
    expected = [(5, 5, 3, True)] * 2 + [
        (None, 5, 3, False),
        (None, None, 1, True),
        (1, 2, 2, False),
        (2, 2, 2, True),
    ]
    assert_same_rows(find_exact_duplicates(docs).select(*DEDUP_COLUMNS), expected)
    assert_same_rows(
        drop_exact_duplicates(docs),
        collect_sorted(docs.filter(col("doc_id").isin(2, 5)).distinct()),
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(drop_exact_duplicates(make_documents(spark, []))) == []
