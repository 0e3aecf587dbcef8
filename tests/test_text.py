"""Tests for character n-grams and frequent substrings against hand-computed and brute-force results."""

import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from logtally.catalog import QUERIES
from logtally.operators import substrings
from logtally.operators.substring_tasks import count_next_lengths
from logtally.plans.text import counts
from logtally.plans.text.similarity import corpus_similarity
from logtally.sources.scratch import stage, staged_size
from tests.brute_force import maximal_substrings, ngrams, read_table_rows
from tests.helpers import assert_same_rows, collect_sorted
from tests.invented import make_df


def make_lines_df(spark, texts):
    return make_df(spark, [(text,) for text in texts], "line string")


@pytest.mark.parametrize(
    "text, n, expected",
    [
        ("banana", 2, {"ba": 1, "an": 2, "na": 2}),
        ("aaaa", 3, {"aaa": 2}),
        ("Aa a", 1, {"A": 1, "a": 2, " ": 1}),
        ("a b", 2, {"a ": 1, " b": 1}),
        ("ab", 2, {"ab": 1}),
        ("a", 2, {}),
        ("", 1, {}),
        (None, 2, {}),
        ("ab\ncd\r\nab\rc", 2, {"ab": 2, "cd": 1}),
        (
            "a\N{LINE SEPARATOR}b",
            2,
            {"a\N{LINE SEPARATOR}": 1, "\N{LINE SEPARATOR}b": 1},
        ),
        ("été", 2, {"ét": 1, "té": 1}),
        ("a😀b", 2, {"a😀": 1, "😀b": 1}),
    ],
)
def test_ngram_counts_for_single_text(spark, text, n, expected):
    assert (
        dict(collect_sorted(counts.ngram_counts(make_lines_df(spark, [text]), n=n)))
        == expected
    )


@pytest.mark.parametrize("n", [1, 2, 15, 16, 17, 40])
def test_each_ngram_position_is_counted_once_across_text_lengths(spark, n):
    rng = random.Random(n)
    texts = [
        "".join(rng.choices("ab😀\n", [30, 30, 30, 1], k=length))
        for length in [*range(80), 50_000]
    ]
    expected = Counter(ngram for text in texts for ngram in ngrams(text, n))
    assert_same_rows(
        counts.ngram_counts(make_lines_df(spark, texts).repartition(5), n=n),
        expected.items(),
    )


@pytest.mark.parametrize("n", [0, -1, 1.5, "2", True])
def test_ngram_size_must_be_positive_integer(spark, n):
    with pytest.raises(ValueError):
        counts.ngram_counts(make_lines_df(spark, ["abc"]), n=n)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_frequent_substrings_query_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    texts = [
        row.line
        for row in read_table_rows(data_dir, "text_lines")
        if row.line is not None
    ]
    expected = maximal_substrings(texts, max(5, Fraction(len(texts), 100)))
    assert_same_rows(QUERIES["frequent_substrings"](spark, data_dir), expected)


@pytest.mark.parametrize("seed", range(4))
def test_frequent_substrings_of_overlapping_and_periodic_text(spark, seed):
    rng = random.Random(seed)
    sources = [
        "".join(rng.choices("ab", k=70)),
        "ab" * 30,
        "a" * 40,
        "abc\tabc\x00" * 6,
    ]
    texts = [
        rng.choice(["", "x", "\n"]).join(
            rng.choice(sources)[rng.randrange(20) : rng.randrange(70)] for _ in "12"
        )
        for _ in range(60)
    ]
    assert_same_rows(
        counts.frequent_substrings(make_lines_df(spark, texts), min_lines=3),
        maximal_substrings(texts, 3),
    )


def test_frequent_substrings_have_no_length_limit(spark):
    passage = "".join(random.Random(0).choices("abcdefghij ", k=5_000))
    texts = [f"{n}{passage}{n}" for n in range(5)] + ["=" * 3_000] * 6
    assert_same_rows(
        counts.frequent_substrings(make_lines_df(spark, texts)),
        [(passage, 5_000, 5), ("=" * 3_000, 3_000, 6)],
    )


def test_staged_size_is_linear_for_long_repeated_character_run(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        substrings, "stage", lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1]
    )
    assert_same_rows(
        counts.frequent_substrings(make_lines_df(spark, ["=" * 50_000] * 6)),
        [("=" * 50_000, 50_000, 6)],
    )
    assert (
        len(staged_dfs) <= 17
        and max(staged_size(df).bytes for df in staged_dfs) < 40 * 50_000
    )


def generate_common_word_lines(num_lines):
    """Generate synthetic lines with frequent words but rare word sequences."""
    rng = random.Random(num_lines)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(50)]
    return [" ".join(rng.choices(words, k=12)) for _ in range(num_lines)]


def test_search_does_not_stage_rare_substrings_or_copy_input_per_pass(
    spark, monkeypatch
):
    texts = generate_common_word_lines(400) + [
        f"{n % 10}{'=' * 90}{n}" for n in range(40)
    ]
    staged_dfs = []
    monkeypatch.setattr(
        substrings, "stage", lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1]
    )
    assert_same_rows(
        counts.frequent_substrings(make_lines_df(spark, texts), min_lines=40),
        maximal_substrings(texts, 40),
    )
    assert sum(staged_size(df).rows for df in staged_dfs) < sum(map(len, texts)) / 20
    assert [staged_size(df).rows for df in staged_dfs if "text" in df.columns] == [40]


@pytest.mark.parametrize(
    "texts, min_lines, rows_per_character",
    [(generate_common_word_lines(1_000), 100, 0.1), (["=" * 50_000], 1, 1)],
    ids=["prose", "ruler"],
)
def test_task_output_row_count_is_bounded(
    spark, monkeypatch, texts, min_lines, rows_per_character
):
    original_in_tasks = substrings._in_tasks
    output_row_counts = []
    batch = pa.record_batch({"text": texts, "weight": [1] * len(texts)})

    def record_output_row_count(df, task, schema, *args):
        if task is count_next_lengths:
            output_row_counts.append(sum(map(len, task([batch], *args))))
        return original_in_tasks(df, task, schema, *args)

    monkeypatch.setattr(substrings, "_in_tasks", record_output_row_count)
    counts.frequent_substrings(make_lines_df(spark, texts), min_lines=min_lines)
    assert max(output_row_counts) < rows_per_character * sum(map(len, texts))


def test_corpus_similarity_includes_pairs_with_no_shared_ngrams(spark):
    rows = [
        ("a", "abcd"),
        ("b", "abc"),
        ("b", "abc"),
        ("c", "xyz"),
        ("short", "ab"),
        (None, "abc"),
    ]
    actual = corpus_similarity(
        make_df(spark, rows, "corpus string, line string")
    ).collect()
    assert sorted(map(tuple, actual)) == [
        ("a", "b", 1, pytest.approx(0.5**0.5)),
        ("a", "c", 0, 0),
        ("b", "c", 0, 0),
    ]
