"""Test secret scanning against reference regexes, and randomness checks on held-out strings. Credentials are synthetic."""

import hashlib
import random
import re

import pytest

from logtally.llm import queries, randomness
from logtally.llm.secret_scan import compute_rejection_levels, scan_secrets
from tests.helpers import collect_sorted
from tests.invented import write_tables
from tests.llm.samples import (
    collect_by_doc_id,
    make_documents,
    generate_prose,
    collect_records,
    read_records,
    with_conflicting_columns,
)

BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
NON_RANDOM_STRINGS = [
    "AbstractSingletonProxyFactoryBean",
    "get_user_account_balance_by_id",
    "usr/local/lib/python3/site/packages",
    "a-rather-long-slug-of-an-article-2024",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "XXXXXXXXXXXXXXXX1111111111111111",
    "0F0F0F0F0F0F0F0F0F0F0F0F0F0F",
    "pneumonoultramicroscopicsilicovolcanoconiosis",
]


def random_token(rng, encoding, length):
    return "".join(rng.choices("".join(randomness.ENCODINGS[encoding]), k=length))


def base_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_pattern_matches_on_corpus_and_edge_case_texts(spark, medium_dir, tmp_path):
    texts = [
        None,
        "",
        "token=12345",
        "😀 PassWord' : '123456",
        "token=token=abcdef",
        "to\u212aen=abcdef",
        "a" * 23,
    ]
    texts += ["x" + "a" * 24, "AKIA" + "1" * 15, "AKIA" + "1" * 30, "secret\t=abcdef"]
    texts += [generate_prose(0, 100_000) + "apikey:a.b/c="]
    texts += [doc["text"] for doc in read_records(medium_dir)]
    data_dir = write_tables(
        tmp_path, documents=[(n, text, None) for n, text in enumerate(texts)]
    )
    actual = collect_by_doc_id(queries.secret_spans(spark, data_dir))
    for doc_id, text in enumerate(texts):
        spans, row = base_spans(text), actual[doc_id]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("random")
        ] == spans
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind, *_ in BASE_RULES
        )
    assert actual[3]["spans"] == "assign:2:21"


@pytest.mark.parametrize("encoding", ["hex", "base32", "base64"])
@pytest.mark.parametrize("length", [20, 40, 200])
def test_p_values_of_random_tokens_are_calibrated(encoding, length):
    rng = random.Random(length)
    p_values = [
        randomness.randomness_p_value(random_token(rng, encoding, length), encoding)
        for _ in range(2_000)
    ]
    assert (
        sum(p <= 0.01 for p in p_values) <= 40
        and 40 <= sum(p <= 0.05 for p in p_values) <= 140
    )


def test_each_randomness_check_detects_its_target_pattern():
    assert randomness.symbol_uniformity_p_value([0, 9, 9, 0, 3] * 8, 16) < 1e-6
    assert (
        randomness.class_uniformity_p_value(
            "abcdefghijklmnopqrstuvwxyZ", randomness.ENCODINGS["base62"]
        )
        < 1e-4
    )
    assert (
        randomness.runs_p_value([n // 2 % 8 + 8 * (n % 2) for n in range(32)], 16)
        < 1e-4
    )
    assert randomness.serial_correlation_p_value(range(40)) < 1e-4


def test_detects_keys_without_keywords_and_ignores_non_random_strings(spark):
    rng = random.Random(0)
    encodings = [name for name in randomness.ENCODINGS if name != "hex"]
    keys = [
        random_token(rng, rng.choice(encodings), rng.choice([24, 40, 88]))
        for _ in range(300)
    ]
    webhook_url = f"https://example.org/services/hooks/incoming/messages/{random_token(rng, 'upper_hex', 32)}"
    actual = collect_by_doc_id(
        scan_secrets(
            make_documents(
                spark,
                [f"é {token}." for token in [*keys, *NON_RANDOM_STRINGS, webhook_url]],
            )
        )
    )
    spans = [
        [(f["start"], f["end"]) for f in actual[n]["findings"]]
        for n in range(len(actual))
    ]
    assert (
        sum(doc_spans == [(2, 2 + len(key))] for doc_spans, key in zip(spans, keys))
        >= 294
    )
    assert spans[300:] == [[]] * len(NON_RANDOM_STRINGS) + [
        [(len(webhook_url) - 30, len(webhook_url) + 2)]
    ]


def test_benjamini_hochberg_steps_up_per_length_and_ignores_duplicates(spark):
    def make_candidate(length, neg_log2_p, digest):
        return (("hex", 0, length, 2.0**-neg_log2_p * 0.999, digest),)

    # At an FDR of 0.1, the short tokens' thresholds are 0.025, 0.05, 0.075 and 0.1, so rank 1 is rejected via rank 2.
    rows = [
        make_candidate(20, neg_log2_p, digest)
        for digest, neg_log2_p in enumerate([5, 5, 3, 1])
    ]
    rows += [make_candidate(40, 4, 9)] * 50 + [make_candidate(40, 1, 10)]
    schema = "finding struct<encoding: string, start: int, end: int, p_value: double, digest: int>"
    assert collect_sorted(
        compute_rejection_levels(spark.createDataFrame(rows, schema), 0.1)
    ) == [("hex/5", 40)]


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["token=abcdef"] * 3, [1, 1, None]), "findings finding"
    )
    assert [
        [f["secret_start"] for f in row["findings"]]
        for row in collect_records(scan_secrets(docs))
    ] == [[6]] * 3
    assert collect_records(scan_secrets(make_documents(spark, []))) == []
