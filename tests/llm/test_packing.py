"""Tests for sequence packing: lossless token round trips, and the linear program against known optima."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import crc32
from tokenizers import Tokenizer

from logtally.llm import cutting_stock, packing, queries
from tests.helpers import disable_broadcast_and_coalescing
from tests.invented import make_df
from tests.llm.samples import (
    make_documents,
    generate_prose,
    collect_records,
    read_records,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's ÉCOLE\u00a0x\x1cy ΟΔΟΣ",
    "a ~ b~",
    "<|endoftext|>x",
    "e \u0301 日本語😀 12",
    "x" * 900,
]


def tokenizer_path(filename=packing.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_texts(texts, tokenizer_file=packing.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    return [
        [*e.ids, 2]
        for e in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_every_corpus_token_is_packed_exactly_once(spark, medium_dir):
    docs = read_records(medium_dir)
    tokens_by_doc = dict(
        zip(
            (doc["doc_id"] for doc in docs), encode_texts([doc["text"] for doc in docs])
        )
    )
    pieces = collect_records(queries.packed_pieces(spark, medium_dir))
    doc_offsets = Counter()
    seq_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(token_ids),
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[piece["start"] :][: piece["length"]], "<u4")
        )
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == seq_lengths[piece["sequence_id"]]
        seq_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= 4_096
    )
    assert sum(seq_lengths.values()) > 0.99 * 4_096 * len(seq_lengths)


def test_edge_case_documents_round_trip_through_packing(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 20_000),
        *(generate_prose(n, n % 40) for n in range(200)),
        *["one length"] * 150,
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "length start ids")
    with disable_broadcast_and_coalescing(spark):
        pieces = with_conflicting_columns(
            packing.tokenize_documents(docs, capacity=100, id_bytes=2),
            "piece row class offset position",
        )
        packed_df = packing.pack_pieces(pieces, capacity=100, length_classes=40)
        sequences = collect_records(
            packing.assemble_sequences(packed_df, capacity=100, pad_id=7, id_bytes=2)
        )
    doc_parts = defaultdict(dict)
    for sequence in sequences:
        *parts, padding = np.split(
            np.frombuffer(sequence["ids"], "<u2"), np.cumsum(sequence["lengths"])
        )
        assert list(padding) == [7] * (
            0 if sequence["n_tokens"].bit_count() == 1 else 100 - sequence["n_tokens"]
        )
        for doc_id, start, part in zip(
            sequence["doc_ids"], sequence["starts"], parts, strict=True
        ):
            doc_parts[doc_id][start] = part
    assert [
        [i for _, part in sorted(doc_parts[n].items()) for i in part]
        for n in range(len(texts))
    ] == encode_texts(texts)


@pytest.mark.parametrize(
    "sizes", [[2_049] * 300, [1_366] * 400, range(2_100, 3_900, 9)]
)
def test_splits_documents_to_fill_sequences(spark, sizes):
    tokens_by_doc = [
        np.arange(doc_id, doc_id + size, dtype="<u4")
        for doc_id, size in enumerate(sizes)
    ]
    rows = [
        (doc_id, 0, len(token_ids), token_ids.tobytes())
        for doc_id, token_ids in enumerate(tokens_by_doc)
    ]
    unsplit_df = make_df(
        spark, rows, "doc_id bigint, start bigint, length bigint, ids binary"
    )
    pieces = collect_records(
        packing.pack_pieces(unsplit_df, instead_of_ids=crc32("ids").alias("checksum"))
    )
    doc_offsets, seq_lengths = Counter(), Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == doc_offsets[piece["doc_id"]]
        assert piece["checksum"] == zlib.crc32(
            tokens_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
        seq_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_offsets == dict(enumerate(sizes)) and max(seq_lengths.values()) <= 4_096
    assert len(seq_lengths) <= 1.01 * sum(sizes) / 4_096 + 3
    assert (
        sum(piece["length"] == sizes[piece["doc_id"]] for piece in pieces)
        > len(sizes) / 3
    )


def test_plan_cuts_splits_only_enough_to_fill_gaps():
    lengths = np.array([75])
    patterns = cutting_stock.plan_patterns(lengths, np.array([10**9]), 100)
    assert cutting_stock.plan_cuts(lengths, patterns, 100, max_padding=0.01) == {
        0: (0.25, 25)
    }
    assert cutting_stock.plan_cuts(lengths, patterns, 100, max_padding=0.25) == {}


def test_whitespace_preserving_tokenizer_encodes_unsplit_texts(spark):
    pieces = collect_records(
        packing.tokenize_documents(
            make_documents(spark, EDGE_CASE_TEXTS), tokenizer_path("byte_bpe_50k.json")
        )
    )
    assert [
        list(np.frombuffer(piece["ids"], "<u4")) for piece in pieces
    ] == encode_texts(EDGE_CASE_TEXTS, "byte_bpe_50k.json")


def test_duplicate_rows_and_null_ids_pack_into_unpadded_power_of_two_sequence(spark):
    pieces = packing.tokenize_documents(
        make_documents(spark, ["", "", None, ""], [1, 1, None, None])
    )
    (sequence,) = collect_records(
        packing.assemble_sequences(packing.pack_pieces(pieces))
    )
    assert list(np.frombuffer(sequence["ids"], "<u4")) == [2, 2, 2, 2]


def test_accepts_empty_input_and_rejects_oversized_piece(spark):
    assert (
        collect_records(
            packing.pack_pieces(packing.tokenize_documents(make_documents(spark, [])))
        )
        == []
    )
    with pytest.raises(ValueError):
        packing.pack_pieces(
            make_df(
                spark, [(1, 0, 4_097)], "doc_id bigint, start bigint, length bigint"
            )
        )


def test_column_generation_beats_first_fit_decreasing():
    # Johnson's worst case: first-fit decreasing uses 11 sequences for every 9 in the optimal packing.
    lengths = np.array([23, 26, 27, 51])
    demand = np.array([12, 6, 6, 6]) * 10**9
    patterns = cutting_stock.plan_patterns(lengths, demand, 100)
    assert sum(pattern.sequences for pattern in patterns) == 9 * 10**9


@pytest.mark.parametrize("seed", range(20))
def test_pricing_finds_optimal_pattern_and_plan_meets_demand(seed):
    rng = random.Random(seed)
    lengths, prices = np.array(sorted(rng.sample(range(4, 41), 4))), np.array(
        [rng.uniform(-0.1, 1) for _ in range(4)]
    )
    all_patterns = np.array(
        list(product(*(range(40 // length + 1) for length in lengths)))
    )
    candidates = cutting_stock.price_patterns(lengths, prices, 40)
    assert (candidates @ lengths).max() <= 40
    assert candidates[0] @ prices == pytest.approx(
        (all_patterns[all_patterns @ lengths <= 40] @ prices).max()
    )

    histogram = {rng.randint(1, 200): rng.choice([1, 3, 10**7]) for _ in range(60)}
    lengths, demand = cutting_stock.merge_length_classes(histogram, 30)
    patterns = cutting_stock.plan_patterns(lengths, demand, 200)
    assert demand.sum() == sum(histogram.values()) and all(
        counts @ lengths <= 200 for counts, _ in patterns
    )
    assert list(
        sum(counts * num_sequences for counts, num_sequences in patterns)
    ) == list(demand)


@pytest.mark.parametrize("seed", range(12))
def test_basis_stays_well_conditioned_with_many_low_demand_lengths(seed):
    rng = random.Random(seed)
    sizes = [
        min(int(rng.lognormvariate(5 + seed / 12, 1)) + 1, 4_096) for _ in range(1_000)
    ]
    lengths, demand = cutting_stock.merge_length_classes(Counter(sizes), 256)
    basis, usage = cutting_stock.solve_relaxation(lengths, demand, 4_096)
    assert np.linalg.cond(basis) < 1e11
    assert usage @ basis == pytest.approx(demand, abs=1e-3)
    assert usage.sum() <= demand @ lengths / 4_096 + 1
