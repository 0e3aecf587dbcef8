"""Test quality rules against a Python reference, hand-computed cases and corpus labels. Low-quality text is synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from logtally.llm import quality, queries
from logtally.llm.quality import (
    ReferenceProfile,
    drop_low_quality,
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.samples import (
    assert_no_python_udfs,
    collect_by_doc_id,
    make_documents,
    generate_prose,
    collect_records,
    read_records,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
ENGLISH_REFERENCE = ReferenceProfile(
    "en",
    [0.15, 0.85, *[0] * 6],
    {"the": 0.11, "of": 0.055, "and": 0.055, "to": 0.055, "a": 0.055},
)


def expected_base_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * repeats > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def get_base_metrics(row):
    return tuple(row[name] for name in BASE_COLUMNS)


def generate_language_prose(language, seed):
    return generate_prose(
        f"{language}{seed}",
        common=[language + word for word in ENGLISH_REFERENCE.words],
    )


def without_common_words(seed):
    return " ".join(
        word
        for word in generate_prose(seed, 250).split()
        if word not in ENGLISH_REFERENCE.words
    )


def make_multilingual_docs_with_junk(spark):
    """Build synthetic prose (IDs below 100) and junk (IDs from 100) detectable only by its lack of common words."""
    docs = make_documents(
        spark, [without_common_words(seed) for seed in range(2)], [100, 101], lang="en"
    )
    for n, language in enumerate(["de", "en", "fr"]):
        ids = range(20 * n, 20 * n + 20)
        docs = docs.union(
            make_documents(
                spark,
                [generate_language_prose(language, seed) for seed in ids],
                ids,
                lang=language,
            )
        )
    return docs


def test_base_metrics_on_edge_case_texts(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n\t\n \n",
        "a b",
        "a a a a",
        "x\n\nx\n x\nx\r\n",
        "😀\u00a0é\x85 <#>",
        generate_prose(0, 100_000),
    ]
    texts += [
        "".join(rng.choices("ab \n\x0b|", k=length)) for length in range(0, 400, 7)
    ] + ["= " * 50_000]
    actual = collect_by_doc_id(
        evaluate_quality(make_documents(spark, texts), [ENGLISH_REFERENCE])
    )
    assert [get_base_metrics(actual[n]) for n in range(len(texts))] == [
        expected_base_metrics(text) for text in texts
    ]
    assert get_base_metrics(actual[4]) == (4, 4, 0, 0, 4, True) and get_base_metrics(
        actual[5]
    ) == (4, 4, 0, 1, 4, True)
    assert (
        not actual[0]["kept"]
        and actual[3]["word_distance"] is None
        and actual[3]["character_distance"] is None
    )


def test_base_rules_at_thresholds(spark):
    def make_text(repeated, unique):
        return " ".join(
            [f"r{n}" for n in range(repeated)] * 2 + [f"u{n}" for n in range(unique)]
        )

    actual = collect_by_doc_id(
        evaluate_quality(
            make_documents(
                spark,
                [
                    make_text(0, 49),
                    make_text(0, 50),
                    make_text(15, 30),
                    make_text(15, 29),
                ],
            ),
            [],
        )
    )
    assert [actual[n]["kept"] for n in range(4)] == [False, True, True, False]


@pytest.mark.parametrize(
    "one, other, expected",
    [
        ([0.5, 0.5], [0.5, 0.5], 0),
        ([1.0, 0.0], [0.0, 1.0], 1),
        ([1.0, 0.0], [0.5, 0.5], 1.5 - 0.75 * math.log2(3)),
    ],
)
def test_jensen_shannon_distance(spark, one, other, expected):
    (distance,) = (
        spark.range(1).select(jensen_shannon_distance(lit(one), lit(other))).first()
    )
    assert distance**2 == pytest.approx(expected)


def test_drops_junk_even_when_its_duplicates_outnumber_clean_docs(spark):
    clean = [generate_prose(seed, 60 + 10 * seed) for seed in range(30)]
    junk = [
        generate_prose(100).upper(),
        generate_prose(101).replace(" ", "$$$ "),
        " ".join(map(str, range(200))),
    ]
    junk += [" buy ".join(map(str, range(1_000, 1_100)))] * 60
    docs = with_conflicting_columns(
        make_documents(spark, clean + junk, lang=None), "kept n_words row words digest"
    )
    references = fit_references(docs)
    assert [(r.language, set(r.words)) for r in references] == [
        (None, set(ENGLISH_REFERENCE.words))
    ]
    filtered_df = drop_low_quality(docs, references)
    assert filtered_df.columns == docs.columns
    assert {
        n: row["kept"] for n, row in collect_by_doc_id(filtered_df).items()
    } == dict.fromkeys(range(30), "clash")
    assert "Exchange" not in assert_no_python_udfs(filtered_df)
    two_step_df = evaluate_quality(docs.select("doc_id", "text"), references).drop(
        "text"
    )
    assert collect_by_doc_id(
        quality.evaluate_corpus_quality(docs)
    ) == collect_by_doc_id(two_step_df)


def test_reference_fitting_deduplicates_all_texts(spark):
    clean = [generate_prose(seed) for seed in range(6)]
    junk = generate_prose(100).upper()
    notes = [f"note {n}" for n in range(1_001)] * 10
    ids = [*range(6), 6, 6, None, *range(7, 13 + len(notes))]
    docs = make_documents(spark, clean + [junk] * 9 + notes, ids)
    assert set(
        collect_by_doc_id(quality.evaluate_corpus_quality(docs).filter("kept"))
    ) == set(range(6))
    assert fit_references(docs) == fit_references(make_documents(spark, [*clean, junk]))


@pytest.mark.parametrize(
    "label, mix", [(None, "de en fr " * 3), ("und", "en " * 6 + "fr " * 3)]
)
def test_mixed_language_label_does_not_affect_other_verdicts(spark, label, mix):
    docs = make_multilingual_docs_with_junk(spark)
    texts = [
        generate_language_prose(language, 200 + n)
        for n, language in enumerate(mix.split())
    ] + [without_common_words(9)]
    actual = collect_by_doc_id(
        quality.evaluate_corpus_quality(
            docs.union(make_documents(spark, texts, range(200, 210), lang=label))
        )
    )
    assert {n for n, row in actual.items() if not row["kept"]} == {100, 101, 209}
    assert {row["reference_lang"] for row in actual.values()} <= {"de", "en", "fr"}
    assert {n: row for n, row in actual.items() if n < 200} == collect_by_doc_id(
        quality.evaluate_corpus_quality(docs)
    )


def test_language_with_few_common_words_is_retained_without_accepting_junk(spark):
    terse_docs = make_documents(
        spark,
        [without_common_words(seed) for seed in range(200, 210)],
        range(200, 210),
        lang="terse",
    )
    docs = make_multilingual_docs_with_junk(spark).union(terse_docs)
    assert set(collect_by_doc_id(drop_low_quality(docs, fit_references(docs)))) == {
        *range(60),
        *range(200, 210),
    }


def test_fits_one_reference_per_language_at_high_cardinality(spark):
    docs = make_documents(spark, [generate_prose(seed, 100) for seed in range(5 * 130)])
    references = fit_references(
        docs.withColumn("lang", (col("doc_id") % 130).cast("string"))
    )
    assert sorted(int(reference.language) for reference in references) == list(
        range(130)
    )


def test_handles_ties_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [generate_prose(1)] * 3, [7, 7, None]), "kept n_words"
    )
    actual = collect_records(
        evaluate_quality(
            docs,
            [
                ENGLISH_REFERENCE,
                ReferenceProfile(
                    "twin", ENGLISH_REFERENCE.characters, ENGLISH_REFERENCE.words
                ),
            ],
        )
    )
    assert [(row["kept"], row["n_words"], row["reference_lang"]) for row in actual] == [
        (True, 200, "en")
    ] * 3


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert (
        fit_references(docs) == [] and collect_records(drop_low_quality(docs, [])) == []
    )
    assert collect_records(quality.evaluate_corpus_quality(docs)) == []


def test_corpus_verdicts_agree_with_labels(spark, medium_dir):
    actual = collect_by_doc_id(queries.quality_verdicts(spark, medium_dir))
    expected = {
        doc["doc_id"]: expected_base_metrics(doc["text"])
        for doc in read_records(medium_dir)
    }
    assert {n: get_base_metrics(row) for n, row in actual.items()} == expected
    labeled_rows = [
        (label["quality"], actual[label["doc_id"]])
        for label in read_records(medium_dir, "labels")
    ]
    confusion_matrix = Counter(
        (quality_label, row["kept"])
        for quality_label, row in labeled_rows
        if not row["base_failed"]
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
    )
