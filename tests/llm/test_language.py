"""Language identification by held-out accuracy. The extra languages are made up for the test."""

import zlib

import pytest

from logtally.llm import queries
from logtally.llm.language import identify_languages, train_language_model
from tests.helpers import collect_sorted
from tests.invented import make_df
from tests.llm.samples import (
    collect_by_doc_id,
    make_documents,
    generate_prose,
    collect_records,
    read_records,
    with_conflicting_columns,
)

# Two pairs of closely related languages; each pair differs in only a few syllables.
SYLLABLES = {
    "north": "ba ker lin mo nat pel ris tu".split(),
    "south": "ba ker lin mo nat pel ros tü".split(),
    "east": "да ко ли мир на по ра сту".split(),
    "west": "да ко ли мир на по рі сть".split(),
}


def generate_text(language, seed, num_words=30):
    return generate_prose(
        f"{language}{seed}", num_words, SYLLABLES[language][:2], SYLLABLES[language]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(60)
    ]
    rows += [(None, "ghost"), ("123", "ghost"), ("unlabelled", None), *[rows[0]] * 200]
    return train_language_model(
        make_df(spark, rows, "text string, lang string"), examples_per_language=40
    )


def test_accuracy_on_held_out_corpus_documents(spark, medium_dir):
    results = collect_by_doc_id(queries.document_languages(spark, medium_dir))
    docs = read_records(medium_dir)
    assert len(results) == len(docs) and all(
        0 <= row["score"] <= 1 for row in results.values()
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in results.items()
    )
    correct = [
        results[doc["doc_id"]]["lang_pred"] == doc["lang"]
        for doc in docs
        if results[doc["doc_id"]]["held_out"]
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_related_languages_are_grouped_into_families_and_distinguished(spark, model):
    assert model.families == [["east", "west"], ["north", "south"]]
    labels = [language for language in SYLLABLES for _ in range(25)]
    docs = make_documents(
        spark,
        [generate_text(language, 100 + n) for n, language in enumerate(labels)],
        lang="misleading",
    )
    assert collect_sorted(
        identify_languages(docs, model).select("doc_id", "lang_pred")
    ) == list(enumerate(labels))


def test_handles_edge_case_rows_and_reads_past_long_text_prefix(spark, model):
    long_text = (
        f"{generate_text('north', 0, 5_000)} {generate_text('west', 0, 100_000)}"
    )
    docs = make_documents(
        spark,
        [None, "", "12 -- 😀", long_text, "kerlin tü", "kerlin tü"],
        [0, 1, None, 3, 4, 4],
    )
    results = collect_records(
        identify_languages(
            with_conflicting_columns(docs, "score family lang_pred"), model
        )
    )
    assert [row["lang_pred"] for row in results] == [
        "und",
        "und",
        "und",
        "west",
        "south",
        "south",
    ]
    assert [row["score"] for row in results[:3]] == [0, 0, 0]


def test_learns_every_label_at_high_cardinality(spark):
    labels = [f"lang{n:03}" for n in range(210)]
    texts = [f"{chr(0x4E00 + n // 14) * 9} {chr(0x5000 + n) * 4}" for n in range(210)]
    model = train_language_model(
        make_df(spark, list(zip(texts, labels)), "text string, lang string")
    )
    assert sum(map(len, model.families)) == 210
    result_df = identify_languages(make_documents(spark, texts), model)
    assert collect_sorted(result_df.select("doc_id", "lang_pred")) == list(
        enumerate(labels)
    )


def test_handles_empty_single_language_and_tied_training_data(spark):
    def train_and_predict(rows):
        model = train_language_model(make_df(spark, rows, "text string, lang string"))
        assert (
            collect_records(identify_languages(make_documents(spark, []), model)) == []
        )
        return collect_sorted(
            identify_languages(make_documents(spark, ["abc"]), model).select(
                "lang_pred", "score"
            )
        )[0]

    assert train_and_predict([]) == ("und", 0)
    assert train_and_predict([("xyz", "only")]) == ("only", 1)
    assert train_and_predict([("abc", "a"), ("abc", "b")])[1] == pytest.approx(
        0.5, abs=0.1
    )
