"""Tests comparing near-duplicate detection with brute force, and DartMinHash with exact weighted Jaccard similarity."""

import math
import random
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from logtally.llm import darts, near_dedup, queries
from logtally.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.brute_force import connected_components
from tests.helpers import (
    disable_broadcast_and_coalescing,
    assert_same_rows,
    collect_sorted,
)
from tests.llm.samples import (
    make_documents,
    generate_prose,
    read_records,
    with_conflicting_columns,
)


def weighted_shingles(text):
    words = (text or "").lower().encode().split()
    shingle_counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in shingle_counts.items()}


def weighted_jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def brute_force_clusters(texts):
    shingles = {doc_id: weighted_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if weighted_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-12
    ]
    return [
        (n, min(group), len(group), n == min(group))
        for n, group in connected_components(shingles, edges).items()
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def test_signature_match_rate_approximates_weighted_jaccard():
    base = generate_prose(0, 60)
    phrase = generate_prose(1, 12) + " "
    rng = random.Random(0)
    texts = [
        base,
        apply_random_edits(base, 1, rng),
        apply_random_edits(base, 4, rng),
        phrase * 2,
        phrase * 9,
        phrase * 300,
    ]
    texts.append(generate_prose(2, 30_000))
    signatures = darts.dart_minhash_signatures(
        darts.build_shingle_sets(pa.array(texts), 5), 4_000
    )
    for i, j in combinations(range(len(texts)), 2):
        exact_similarity = weighted_jaccard(
            weighted_shingles(texts[i]), weighted_shingles(texts[j])
        )
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            exact_similarity, abs=0.03
        )


def test_signatures_are_independent_of_batching():
    texts = [
        "",
        "a",
        "abcdefgh abcdefghi",
        generate_prose(0, 9),
        generate_prose(1, 3_000),
        " ",
    ]
    batched = darts.dart_minhash_signatures(
        darts.build_shingle_sets(pa.array(texts), 5), 120
    )
    unbatched = [
        darts.dart_minhash_signatures(
            darts.build_shingle_sets(pa.array([text]), 5), 120
        )
        for text in texts
    ]
    assert (batched == np.vstack(unbatched)).all() and len(
        np.unique(batched, axis=0)
    ) == 5


def test_corpus_clusters_match_brute_force(spark, small_dir):
    expected = brute_force_clusters(
        {doc["doc_id"]: doc["text"] for doc in read_records(small_dir)}
    )
    assert_same_rows(queries.near_copies(spark, small_dir), expected)


def test_finds_matches_across_blocks_of_oversized_bucket(spark):
    rng = random.Random(0)
    template = generate_prose(0, 150)
    words = [f"u{n}" for n in range(104)]
    variants = [apply_random_edits(template, 3, rng) for _ in range(60)]
    texts = [
        *variants,
        *(apply_random_edits(text, 1, rng) for text in variants[::2]),
        *[generate_prose(1)] * 70,
    ]
    texts += [
        apply_random_edits(generate_prose(2), rng.randrange(1, 7), rng)
        for _ in range(40)
    ]
    texts += [
        " ".join(words[:84]),
        " ".join(words),
        " ".join(words[21:]),
        generate_prose(3, 50_000),
        generate_prose(3, 49_000),
    ]
    texts += [None, "", " \n", "a b", "A  b", "b a"]
    with disable_broadcast_and_coalescing(spark):
        result_df = find_near_duplicates(
            make_documents(spark, texts), NearDedupConfig(block_texts=3)
        )
        assert_same_rows(result_df, brute_force_clusters(dict(enumerate(texts))))


def test_skips_block_pairs_for_buckets_of_near_duplicates_or_shared_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_links", Mock(wraps=near_dedup._links))
    rng = random.Random(0)
    texts = [apply_random_edits(generate_prose(-1), 1, rng) for _ in range(300)] + [
        f"{generate_prose(0)} {generate_prose(n, 30)}" for n in range(2, 302)
    ]
    result_df = find_near_duplicates(
        make_documents(spark, texts), NearDedupConfig(block_texts=16)
    )
    assert collect_sorted(result_df.groupBy("class_size").count()) == [
        (1, 300),
        (300, 300),
    ]
    assert near_dedup._links.call_count == 1


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    texts = [
        generate_prose(0),
        generate_prose(0),
        generate_prose(0) + " more",
        generate_prose(1),
        generate_prose(2),
        generate_prose(2),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [4, 4, 9, None, 1, 1], None),
        "class host weight kept bytes",
    )
    assert_same_rows(
        drop_near_duplicates(docs),
        collect_sorted(docs.filter("doc_id IN (1, 4)").distinct()),
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(drop_near_duplicates(make_documents(spark, []))) == []
