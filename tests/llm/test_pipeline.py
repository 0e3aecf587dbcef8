"""Tests that each pipeline stage filters its input and the final stage packs the remaining documents."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from logtally.llm.corpus import DOCUMENTS_SCHEMA
from logtally.sources.scratch import stage
from logtally.sources.tables import table_path
from tests.invented import arrow_table, make_df
from tests.llm.samples import (
    collect_by_doc_id,
    generate_prose,
    collect_records,
    with_conflicting_columns,
)


def test_each_stage_consumes_previous_stage_output(spark):
    rows = [
        (n, generate_prose(n), "en", ["small", None][n % 2] if n < 20 else "hot", None)
        for n in range(120)
    ]
    rows += [(200, None, None, None, None), (201, "too short", "en", "hot", 9)]
    rows += [(202, generate_prose(300).upper(), "en", "hot", 1)]
    rows += [
        (203, generate_prose(0), None, "small", 1),
        (204, generate_prose(2) + " more", "en", "small", 1),
        rows[4],
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "kept row class slot length"
    )
    input_columns, stage_outputs = docs.columns, []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, ""))
        assert docs.columns == input_columns
        stage_outputs.append(collect_by_doc_id(docs))
    filtered, exact_deduped, near_deduped, mixed = stage_outputs
    assert set(filtered) == {*range(120), 203, 204}
    assert set(filtered) - set(exact_deduped) == {0} and set(exact_deduped) - set(
        near_deduped
    ) == {204}
    doc_counts = Counter(row["source"] for row in mixed.values())
    assert (
        doc_counts["small"] == doc_counts[None] == 10 and 60 <= doc_counts["hot"] <= 68
    )
    sequences = collect_records(corpus_pipeline.STAGES[-1][1](spark, docs, ""))
    assert sorted(
        doc_id for sequence in sequences for doc_id in sequence["doc_ids"]
    ) == sorted(mixed)


def test_fully_filtered_corpus_produces_no_sequences(spark, tmp_path):
    pq.write_table(
        arrow_table([(1, "junk", "en", "web", 4)], DOCUMENTS_SCHEMA),
        table_path(tmp_path, "documents"),
    )
    assert collect_records(corpus_pipeline.run(spark, str(tmp_path))) == []
