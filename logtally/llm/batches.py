"""Shared helpers for Python tasks: size-bounded Arrow batches and vectorized hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the arrays derived from a slice fit in the CPU cache.
SLICE_BYTES = 1 << 17
_BYTES_PER_ROW = 1 << 10


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` size, exceeding ``target_bytes`` by at most one row. Rows are never split."""
    for batch in batches:
        if batch.num_rows:
            row_bytes = (
                pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
                + _BYTES_PER_ROW
            )
            boundaries = (
                np.flatnonzero(
                    np.diff((np.cumsum(row_bytes) - row_bytes) // target_bytes)
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries, batch.num_rows]):
                yield batch.slice(start, end - start)


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[str | None]:
    """Yield each text if it contains a match, else None. The regex never backtracks; only matching texts are copied."""
    matches = pc.match_substring_regex(texts, pattern).to_pylist()
    return (
        text.as_py() if has_match else None for text, has_match in zip(texts, matches)
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with pseudorandom output."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def derive_hashes(hashes: np.ndarray, counter: np.ndarray | int) -> np.ndarray:
    """Return the ``counter``-th value of the pseudorandom stream seeded by each hash."""
    return splitmix64_mix(
        hashes
        + np.atleast_1d(counter + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and its 0-based position within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )
