"""Executor-side search for frequent substrings at every position of a batch of texts.

Substrings are identified by a 126-bit polynomial fingerprint, which takes constant time and space at any length.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTHS_PER_PASS = 4

_SLICE_BYTES = 1 << 18
_PRIMES_AND_BASES = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 1_664_525_017))
_ODD_BASE = 0x9E3779B97F4A7C15


class _SubstringSearch:
    """Search state over concatenated texts, where ``known`` is the longest frequent length so far at each position.

    Each position tests a few candidate lengths, ``step`` apart. If all are frequent, the step is multiplied by
    ``LENGTHS_PER_PASS``; otherwise it is divided by it, until it reaches 0. ``verdicts`` holds the frequent
    fingerprints from each previous pass.

    ``room`` is an upper bound on the length at each position, since a frequent substring cannot contain a line break
    or an infrequent substring. Only the first miss at a position proves a substring infrequent: up to that point,
    all of its occurrences take the same steps.
    """

    def __init__(self, batch: pa.RecordBatch, verdicts: Sequence[np.ndarray]):
        texts = batch["text"].to_pylist()
        self.text = "\n".join([*texts, ""])
        self.owner = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in texts])
        code_points = np.frombuffer(self.text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        line_breaks = np.flatnonzero((code_points == 10) | (code_points == 13))
        positions = np.arange(len(code_points))
        self.room = np.repeat(line_breaks, np.diff(line_breaks, prepend=-1)) - positions
        self._sums = [
            _prefix_sums(code_points + np.uint64(1), *pair)
            for pair in (*_PRIMES_AND_BASES, (1 << 64, _ODD_BASE))
        ]
        self.known, self.step = np.zeros(len(code_points), np.int64), np.minimum(
            self.room, 1
        )
        is_growing = self.step > 0
        for frequent in verdicts:
            starts = np.flatnonzero(self.step)
            next_steps = self.step // LENGTHS_PER_PASS
            for _ in range(LENGTHS_PER_PASS):
                starts = starts[
                    self.known[starts] + self.step[starts] <= self.room[starts]
                ]
                candidates = self.fingerprints(
                    starts, self.known[starts] + self.step[starts]
                )
                starts = starts[_lookup_fingerprints(frequent, candidates) >= 0]
                self.known[starts] += self.step[starts]
            next_steps[starts] = self.step[starts] * LENGTHS_PER_PASS
            is_first_miss = is_growing & (next_steps < self.step)
            is_growing &= ~is_first_miss
            max_lengths = np.where(
                is_first_miss,
                np.minimum(self.room, self.known + self.step - 1),
                self.room,
            )
            self.room = (
                np.minimum.accumulate((positions + max_lengths)[::-1])[::-1] - positions
            )
            self.step = next_steps * (self.known < self.room)

    def unfinished(self) -> np.ndarray:
        """Return the row indices of texts that still have an active search position."""
        return np.flatnonzero(np.bincount(self.owner[self.step > 0]))

    def fingerprints(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the fingerprints as a two-row int64 array with one column per substring."""
        ends, hashes = starts + lengths, []
        for sums, inverse_powers, mod in self._sums:
            hashes.append(mod(mod(sums[ends] - sums[starts]) * inverse_powers[starts]))
        return np.array([hashes[0] << np.uint64(31) | hashes[1], hashes[2]]).view(
            np.int64
        )


def count_next_lengths(
    batches: Iterable[pa.RecordBatch], verdicts: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield summed text weights per candidate fingerprint, plus null-fingerprint rows with the bytes left to search."""
    for batch in _slice_batches(batches):
        search = _SubstringSearch(batch, verdicts)
        starts = np.flatnonzero(search.step)
        lengths = (
            search.known[starts]
            + np.arange(1, LENGTHS_PER_PASS + 1)[:, None] * search.step[starts]
        )
        in_bounds = lengths <= search.room[starts]
        candidate_starts = np.broadcast_to(starts, in_bounds.shape)[in_bounds]
        high, low = search.fingerprints(candidate_starts, lengths[in_bounds])
        candidates = pa.table(
            {"high": high, "low": low, "owner": search.owner[candidate_starts]}
        )
        candidates = candidates.group_by(
            candidates.column_names, use_threads=False
        ).aggregate([])
        weighted = candidates.append_column(
            "weight", batch["weight"].take(candidates["owner"])
        )
        counts = weighted.group_by(["high", "low"], use_threads=False).aggregate(
            [("weight", "sum")]
        )
        sizes = pc.binary_length(batch["text"]).take(search.unfinished())
        remaining = pa.table({"bytes_left": [pc.sum(sizes, min_count=0).as_py()]})
        result = pa.concat_tables(
            [counts.rename_columns({"weight_sum": "weight"}), remaining],
            promote_options="default",
        )
        yield from result.select(["high", "low", "weight", "bytes_left"]).to_batches()


def unfinished_texts(
    batches: Iterable[pa.RecordBatch], verdicts: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield the texts that later passes still need to scan."""
    for batch in _slice_batches(batches):
        yield batch.take(_SubstringSearch(batch, verdicts).unfinished())


def longest_strings(
    batches: Iterable[pa.RecordBatch], verdicts: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield each position's longest match, flagged if the match at the preceding position ever contains it."""
    for batch in _slice_batches(batches):
        search = _SubstringSearch(batch, verdicts)
        starts = np.flatnonzero(search.known)
        lengths = search.known[starts]
        high, low = search.fingerprints(starts, lengths)
        matches = pa.table(
            {
                "high": high,
                "low": low,
                "length": lengths,
                "covered": search.known[starts - 1] > lengths,
            }
        )
        yield from matches.group_by(["high", "low", "length"]).aggregate(
            [("covered", "any")]
        ).to_batches()


def spell_out(
    batches: Iterable[pa.RecordBatch],
    verdicts: Sequence[np.ndarray],
    wanted: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Resolve the ``wanted`` fingerprints and lengths to text, flagging prefixes of longer frequent substrings."""
    for batch in _slice_batches(batches):
        search = _SubstringSearch(batch, verdicts)
        starts = np.flatnonzero(search.known)
        high, low = search.fingerprints(starts, search.known[starts])
        by_fingerprint = pa.table({"high": high, "low": low, "start": starts}).group_by(
            ["high", "low"]
        )
        starts, spans = (
            by_fingerprint.aggregate([("start", "min")])["start_min"].to_numpy(),
            {},
        )
        for length in np.unique(wanted[2]).tolist():
            starts = starts[search.known[starts] >= length]
            indices = _lookup_fingerprints(wanted, search.fingerprints(starts, length))
            for start, index in zip(
                starts[indices >= 0].tolist(), indices[indices >= 0].tolist()
            ):
                spans[index, bool(search.known[start] > length)] = slice(
                    start, start + length
                )
        if spans:
            indices, extends = map(list, zip(*spans))
            columns = [
                *wanted[:2, indices],
                [search.text[span] for span in spans.values()],
                extends,
            ]
            yield pa.record_batch(
                list(map(pa.array, columns)), ["high", "low", "substring", "extends"]
            )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        slice_starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // _SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def _prefix_sums(values: np.ndarray, modulus: int, base: int) -> tuple:
    """Return prefix sums of ``values[i] * base ** i``, inverse powers to shift a range to 0, and a modulo function."""

    def mod(numbers: np.ndarray) -> np.ndarray:
        return numbers if modulus == 1 << 64 else numbers % np.uint64(modulus)

    def compute_powers(factor: int) -> np.ndarray:
        powers = np.ones(1, np.uint64)
        while len(powers) < len(values):
            powers = np.append(
                powers, mod(powers * np.uint64(pow(factor, len(powers), modulus)))
            )
        return powers[: len(values)]

    sums = np.cumsum(np.append(np.uint64(0), mod(values * compute_powers(base))))
    return sums, compute_powers(pow(base, -1, modulus)), mod


def _lookup_fingerprints(
    sorted_keys: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    """Return the column index of each fingerprint in ``sorted_keys``, or -1 if it is absent."""
    if not sorted_keys.size:
        return np.full(fingerprints.shape[1], -1)
    idx = np.searchsorted(sorted_keys[0], fingerprints[0]).clip(
        max=sorted_keys.shape[1] - 1
    )
    return np.where(
        (sorted_keys[0][idx] == fingerprints[0])
        & (sorted_keys[1][idx] == fingerprints[1]),
        idx,
        -1,
    )
