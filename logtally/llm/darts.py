"""Weighted word shingles, DartMinHash signatures and exact weighted Jaccard similarity, computed on executors."""

from math import ceil, exp, factorial, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logtally.llm.batches import derive_hashes, expand_counts, splitmix64_mix

# Poisson(1) CDF scaled to 32 bits: a uniform value at or above exactly k of these bounds maps to a count of k.
_POISSON_BOUNDS = (
    np.cumsum([exp(-1) / factorial(k) for k in range(12)]) * 2**32
).astype(np.uint64)
_NO_DART = np.iinfo(np.uint64).max


class WeightedSets(NamedTuple):
    """Non-empty weighted sets in CSR layout: set ``i`` is ``elements[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts[:-1])


def build_shingle_sets(texts: pa.Array, size: int) -> WeightedSets:
    """Build each text's set of lowercased ``size``-word shingles, as 64-bit hashes weighted by 1 + ln(count).

    Words are split on ASCII whitespace. A text with fewer than ``size`` words, even an empty one, yields one shingle.
    """
    word_hashes, word_counts = _word_hashes(texts)
    set_ids, positions = expand_counts(np.maximum(word_counts - size + 1, 1))
    # Zero-pad after each text so that a short text's only shingle does not extend into the next text.
    padded = np.zeros(len(word_hashes) + size * len(word_counts), np.uint64)
    padded[
        np.arange(len(word_hashes))
        + size * np.repeat(np.arange(len(word_counts)), word_counts)
    ] = word_hashes
    window_hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for offset in range(size):
        window_hashes = splitmix64_mix(
            window_hashes + padded[offset : offset + len(window_hashes)]
        )
    hashes = window_hashes[
        (np.cumsum(word_counts + size) - word_counts - size)[set_ids] + positions
    ]
    for set_hashes in np.split(hashes, np.flatnonzero(positions == 0)[1:]):
        set_hashes.sort()
    unique_indices = np.flatnonzero((positions == 0) | (hashes != np.roll(hashes, 1)))
    starts = np.searchsorted(set_ids[unique_indices], np.arange(len(word_counts) + 1))
    return WeightedSets(
        starts,
        hashes[unique_indices],
        1 + np.log(np.diff(unique_indices, append=len(hashes))),
    )


def dart_minhash_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute a DartMinHash signature for each set, one per row (Christiani, 2020).

    Two signatures match at a coordinate with probability equal to the sets' weighted Jaccard similarity.

    For each element, hashing generates a Poisson process of points ("darts") in the weight-rank plane, averaging
    one per unit cell. A dart hits a set if it lies below the element's weight. Each dart maps to one coordinate,
    which keeps its lowest-ranked hit. About ``k ln k`` hits fill ``k`` coordinates, so the cost per set is that
    plus the set size, rather than their product. The rank range is extended until every coordinate is filled.
    """
    total_weights = sets.sums(sets.weights)
    signatures = np.full((len(total_weights), num_hashes), _NO_DART, np.uint64)
    element_idx, level = expand_counts(np.ceil(sets.weights).astype(np.int64))
    strip_hashes = derive_hashes(sets.elements[element_idx], level)
    set_ids = sets.owners()[element_idx]
    # Fraction of each unit-height strip that lies below the element's weight, scaled by 2 ** 20.
    coverage = np.ceil(
        np.minimum(sets.weights[element_idx] - level, 1) * 2**20
    ).astype(np.uint64)
    rank_offsets = np.zeros(len(total_weights), np.int64)
    target_hits = ceil(num_hashes * (log(num_hashes) + 1))
    while len(strip_hashes):
        rank_spans = np.ceil(target_hits / total_weights).astype(np.int64)
        strip_idx, cell_ranks = expand_counts(rank_spans[set_ids])
        cell_ranks += rank_offsets[set_ids][strip_idx]
        cell_hashes = derive_hashes(strip_hashes[strip_idx], cell_ranks)
        cell_idx, dart_idx = expand_counts(
            np.searchsorted(_POISSON_BOUNDS, cell_hashes >> np.uint64(32), side="right")
        )
        darts = derive_hashes(cell_hashes[cell_idx], dart_idx)
        strip_idx = strip_idx[cell_idx]
        # Dart bit layout: the low 20 bits are its height, all bits above them select its coordinate, and the top 32
        # are its rank within the cell.
        ranks = (cell_ranks[cell_idx].astype(np.uint64) << np.uint64(32)) | (
            darts >> np.uint64(32)
        )
        ranks[darts & np.uint64(2**20 - 1) >= coverage[strip_idx]] = _NO_DART
        coordinate = ((darts >> np.uint64(20)) % np.uint64(num_hashes)).astype(np.int64)
        np.minimum.at(
            signatures.reshape(-1), set_ids[strip_idx] * num_hashes + coordinate, ranks
        )
        rank_offsets += rank_spans
        is_incomplete = (signatures == _NO_DART).any(axis=1)[set_ids]
        strip_hashes = strip_hashes[is_incomplete]
        set_ids = set_ids[is_incomplete]
        coverage = coverage[is_incomplete]
        target_hits = 2 * num_hashes
    return signatures


def lsh_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each signature to an LSH key. Keys from different bands match only on a hash collision."""
    keys = np.tile(
        splitmix64_mix(np.arange(1, num_bands + 1, dtype=np.uint64)),
        (len(signatures), 1),
    )
    for row in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = splitmix64_mix(keys + row)
    return keys


def cluster_similar_sets(sets: WeightedSets, threshold: float) -> np.ndarray:
    """Label each set with the lowest set index in its connected component.

    Two sets are connected if their exact weighted Jaccard similarity is at least ``threshold``.
    """
    total_weights = sets.sums(sets.weights)
    set_ids = sets.owners()
    _, columns, doc_freqs = np.unique(
        sets.elements, return_inverse=True, return_counts=True
    )
    min_overlap = threshold / (1 + threshold) * total_weights - 1e-9
    # Elements unique to one set cannot be in any intersection, which prunes most sets in a large group up front.
    is_shared = doc_freqs[columns] > 1
    is_pending = sets.sums(sets.weights * is_shared) >= min_overlap + min_overlap.min()
    entries = np.flatnonzero(is_shared & is_pending[set_ids])
    roots = np.arange(len(total_weights))
    member_weights = np.zeros(len(doc_freqs))
    for root in np.flatnonzero(is_pending):
        stack, is_pending[root] = [root] if is_pending[root] else [], False
        while stack and len(entries := entries[is_pending[set_ids[entries]]]):
            member = stack.pop()
            member_slice = slice(sets.starts[member], sets.starts[member + 1])
            member_weights[columns[member_slice]] = sets.weights[member_slice]
            overlap = np.bincount(
                set_ids[entries],
                np.minimum(member_weights[columns[entries]], sets.weights[entries]),
                len(total_weights),
            )
            member_weights[columns[member_slice]] = 0
            neighbors = np.flatnonzero(
                is_pending & (overlap >= min_overlap + min_overlap[member])
            )
            roots[neighbors], is_pending[neighbors] = root, False
            stack.extend(neighbors)
    return roots


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the word count of each text. Words are hashed in 8-byte chunks."""
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    joined = b" " + b" ".join(lowered) + b" " * 8
    data = np.frombuffer(joined, np.uint8)
    in_word = (data != 32) & ((data < 9) | (data > 13))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]
    word_idx, chunk_idx = expand_counts((sizes + 7) // 8)
    chunks = np.ndarray(len(data) - 7, "<u8", joined, strides=1)[
        starts[word_idx] + 8 * chunk_idx
    ]
    chunks <<= (8 * np.maximum(8 * chunk_idx + 8 - sizes[word_idx], 0)).astype(
        np.uint64
    )
    hashes = splitmix64_mix(
        np.add.reduceat(
            derive_hashes(splitmix64_mix(chunks), chunk_idx),
            np.flatnonzero(chunk_idx == 0),
        )
        + sizes.astype(np.uint64)
    )
    text_ends = np.cumsum([len(text) + 1 for text in lowered])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)
