"""Test that surrogates mask PII while preserving types and referential integrity. All personal data is synthetic."""

import re

import pytest

from logtally.llm import queries
from logtally.llm.names import GIVEN_NAMES
from logtally.llm.personal_data import find_mentions
from logtally.llm.surrogate_values import generate_candidate, apply_original_layout
from logtally.llm.surrogates import replace_personal_data
from tests.helpers import disable_broadcast_and_coalescing
from tests.llm.samples import (
    collect_by_doc_id,
    make_documents,
    generate_prose,
    collect_records,
    read_records,
    with_conflicting_columns,
)

KEY = b"a key for tests"
SEEDED_PII_PATTERN = r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"


def rewrite_texts(spark, texts, key=KEY):
    rows_by_id = collect_by_doc_id(
        replace_personal_data(make_documents(spark, texts), key)
    )
    return [rows_by_id[n]["text"] for n in range(len(texts))]


def format_mask(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    )


@pytest.mark.parametrize(
    "kind, written",
    [
        ("email", "Jo.Blöm+7@mail.example.com"),
        ("email", "почта@пример.рф"),
        ("phone", "+1 (202) 555-0143"),
        ("phone", "+44 20 7946 0958"),
        ("phone", "01 99 00 12 34"),
        ("ipv4", "198.51.100.7"),
        ("ipv6", "2001:db8::8A2e:370"),
        ("card", "4111 1111 1111 1111"),
        ("card", "378282246310005"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("ssn", "078-05-1120"),
    ],
)
def test_surrogate_is_valid_and_preserves_type_and_format(kind, written):
    (mention,) = find_mentions(f"at {written}.")
    assert mention[:3] == (3, 3 + len(written), kind)
    surrogate, other_surrogate = (
        apply_original_layout(
            written, kind, generate_candidate(kind, mention.value, key, 1)
        )
        for key in (KEY, b"another")
    )
    assert len({surrogate, other_surrogate, written}) == 3 and format_mask(
        surrogate
    ) == format_mask(written)
    assert [detected[:3] for detected in find_mentions(surrogate)] == [
        (0, len(written), kind)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "order 4111111111111112",
        "v1.2.3.4.5 or 300.1.1.1",
        "2024-01-15 at 12:30:45",
        "a @ b",
        "New York a::b",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_mentions(text) == []


def test_candidates_cover_format_domain_exactly_once():
    cycle = [
        generate_candidate("surname", "ba", KEY, attempt) for attempt in range(1, 106)
    ]
    assert len(set(cycle)) == 21 * 5 and cycle[-1] == "ba"


def test_surrogates_preserve_gender_script_and_referential_integrity(spark):
    texts = [
        "Mary Quill met Dr. John F. Oakes, and OAKES thanked Mary.",
        "Ольга Петрова и Иван",
        "Mrs Quill",
        "فاطمة",
    ]
    texts += ["+1 (202) 555-0143 or 202-555-0143", "Jo@Example.org jo@example.org"]
    english, russian, later_mention, arabic, phones, emails = rewrite_texts(
        spark, texts
    )
    match = re.fullmatch(
        r"(\w+) (\w+) met Dr. (\w+) F. (\w+), and (\w+) thanked (\w+).", english
    )
    female_name, female_surname, male_name, male_surname, *repeated_names = (
        match.groups()
    )
    assert (
        female_name.lower() in GIVEN_NAMES["latin", "female"]
        and male_name.lower() in GIVEN_NAMES["latin", "male"]
    )
    assert (
        repeated_names == [male_surname.upper(), female_name]
        and later_mention == f"Mrs {female_surname}"
    )
    ru_female_name, ru_surname, _, ru_male_name = russian.lower().split()
    assert (
        ru_female_name in GIVEN_NAMES["cyrillic", "female"]
        and ru_male_name in GIVEN_NAMES["cyrillic", "male"]
    )
    assert (
        re.fullmatch("[а-яё]{4}ова", ru_surname)
        and arabic in GIVEN_NAMES["arabic", "female"]
    )
    assert (
        re.fullmatch(r"\+1 \((\d{3})\) (\d{3}-\d{4}) or \1-\2", phones)
        and len(set(emails.lower().split())) == 1
    )
    combined_text = " ".join([english, russian, later_mention, arabic, phones, emails])
    assert not re.search(
        "(?i)Mary|Quill|John|Oakes|Ольга|Петрова|Иван|فاطمة|555-0143|example",
        combined_text,
    )


def test_collisions_are_resolved_across_documents(spark):
    addresses = [f"1.2.{n // 10}.{n % 10}" for n in range(100)]
    addresses += [
        generate_candidate("ipv4", "1.2.0.0", KEY, attempt) for attempt in (1, 2)
    ]
    names = [name.title() for name in GIVEN_NAMES["latin", "male"]]
    with disable_broadcast_and_coalescing(spark):
        actual = rewrite_texts(spark, [*addresses, *names, *["1.2.0.0"] * 200])
    assert len(set(actual[:102]) - set(addresses)) == len(set(addresses)) and set(
        actual[-200:]
    ) == {actual[0]}
    # Every candidate name occurs in the input, so the surrogates must be a permutation of the input names.
    assert sorted(actual[102:-200]) == sorted(names) and all(
        map(str.__ne__, actual[102:], names)
    )


def test_detects_pii_after_multi_megabyte_document(spark):
    docs = make_documents(spark, ["é " * 2_000_000, "plain", "from 10.0.0.1"]).coalesce(
        1
    )
    assert [
        row["n_entities"]
        for row in collect_records(replace_personal_data(docs, KEY).drop("text"))
    ] == [0, 0, 1]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_prose(0, 100_000)
    docs = make_documents(
        spark,
        [None, "", f"{long_text} 10.0.0.1", "Emma 10.0.0.1", "Emma 10.0.0.1"],
        [0, 1, None, 3, 3],
    )
    actual = collect_records(
        replace_personal_data(
            with_conflicting_columns(docs, "spans kind value retries")
        )
    )
    assert [row["text"] for row in actual[:2]] == [None, ""] and actual[3] == actual[4]
    name, address = (
        actual[3]["text"][span["start"] : span["end"]] for span in actual[3]["spans"]
    )
    assert (
        actual[3]["text"] == f"{name} {address}"
        and actual[2]["text"] == f"{long_text} {address}" != f"{long_text} 10.0.0.1"
    )
    assert collect_records(replace_personal_data(make_documents(spark, []))) == []


def test_replaces_corpus_pii_and_preserves_other_text(spark, medium_dir):
    actual = collect_by_doc_id(queries.texts_with_surrogates(spark, medium_dir))
    seeded_pii_count = 0
    for doc in read_records(medium_dir):
        text, pii_values = actual[doc["doc_id"]]["text"], re.findall(
            SEEDED_PII_PATTERN, doc["text"]
        )
        assert not any(value in text for value in pii_values) and format_mask(
            text
        ) == format_mask(doc["text"])
        assert text == doc["text"] or pii_values or re.search(r"\d{16}", doc["text"])
        seeded_pii_count += len(pii_values)
    assert seeded_pii_count > 20


def test_arabic_indic_digits_are_not_detected_as_surname():
    assert [mention.kind for mention in find_mentions("John ٣٣")] == ["given_name"]
