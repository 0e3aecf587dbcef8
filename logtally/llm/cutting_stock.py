"""Solve the cutting-stock problem for a length histogram using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many pieces of each length are packed into one sequence. A linear program (LP) chooses how
often to use each pattern so that all pieces fit in the fewest sequences. There are too many patterns to enumerate,
so a knapsack subproblem over the dual prices generates only those that improve the objective. Runtime depends on
the number of distinct lengths and on the capacity, not on the number of pieces.
"""

from typing import NamedTuple

import numpy as np

_EPSILON = 1e-9
_MIN_PIVOT = 1e-6
_COLUMNS_PER_PRICING = 64
_MAX_PRICINGS = 600
# Recompute the basis inverse periodically, because pivots accumulate rounding error.
_PRICINGS_PER_INVERSION = 25
# Bounding the inverse's entries keeps the basis well-conditioned. The initial bound leaves headroom for later pivots.
_MAX_FIRST_INVERSE, _MAX_INVERSE = 1e3, 1e7
# Stop once the LP optimality gap is within the relative or the absolute (in sequences) tolerance.
_RELATIVE_GAP, _ABSOLUTE_GAP = 5e-4, 0.5
# Integer rounding can leave up to this many sequences of unused capacity, however well the lengths fit.
_ROUNDING_SEQUENCES = 2


class Pattern(NamedTuple):
    """A packing pattern with ``counts[i]`` pieces of the i-th length, used ``sequences`` times."""

    counts: np.ndarray
    sequences: int


class Cut(NamedTuple):
    """A rule to split a fraction (``share``) of the pieces of one length into ``part``-token chunks and a remainder."""

    share: float
    part: int


def merge_length_classes(
    histogram: dict[int, int], max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a histogram to at most ``max_classes`` ascending lengths and their piece counts.

    The class that is cheapest to pad is repeatedly merged into the next longer one.
    """
    lengths = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[length] for length in lengths], np.int64)
    while len(lengths) > max_classes:
        merge_idx = np.argmin(demand[:-1] * np.diff(lengths))
        demand[merge_idx + 1] += demand[merge_idx]
        lengths, demand = np.delete(lengths, merge_idx), np.delete(demand, merge_idx)
    return lengths, demand


def plan_patterns(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[Pattern]:
    """Return patterns that pack exactly ``demand[i]`` pieces of each of the ascending ``lengths``.

    The LP solution is rounded down, then rounded up by largest fractional part while whole patterns can be filled.
    The remaining pieces, less than one pattern's worth per length, are packed with first-fit decreasing.
    """
    if not len(lengths):
        return []
    columns, usage = solve_relaxation(lengths, demand, capacity)
    remaining, patterns = demand.copy(), []

    def add_pattern(counts: np.ndarray, max_sequences: int) -> None:
        in_pattern = counts > 0
        if sequences := min(
            max_sequences, int((remaining[in_pattern] // counts[in_pattern]).min())
        ):
            np.subtract(remaining, counts * sequences, out=remaining)
            patterns.append(Pattern(counts, sequences))

    floored_usage = np.floor(usage + 1e-6)
    for counts, sequences in zip(columns, floored_usage):
        add_pattern(counts, int(sequences))
    for column in np.argsort(floored_usage - usage, kind="stable"):
        if usage[column] - floored_usage[column] >= 0.5:
            add_pattern(columns[column], 1)
    while remaining.any():
        add_pattern(
            _first_fit_decreasing(lengths, remaining, capacity), int(remaining.max())
        )
    return patterns


def plan_cuts(
    lengths: np.ndarray, patterns: list[Pattern], capacity: int, max_padding: float
) -> dict[int, Cut]:
    """Return cuts that fill the patterns' gaps, keyed by index into ``lengths``. Empty if padding is low enough.

    For example, if a pattern is 25% padding, the pieces in 25% of its sequences are split into gap-sized chunks,
    which supply exactly the tokens needed to fill the rest. Each length uses the cut from its most wasteful pattern.
    """
    gaps = [capacity - int(counts @ lengths) for counts, _ in patterns]
    wasted_sequences = sum(
        gap / capacity * pattern.sequences for gap, pattern in zip(gaps, patterns)
    )
    if (
        wasted_sequences
        <= max_padding * sum(pattern.sequences for pattern in patterns)
        + _ROUNDING_SEQUENCES
    ):
        return {}
    demand = sum(counts * sequences for counts, sequences in patterns)
    cuts = {}
    for gap, (counts, sequences) in zip(gaps, patterns):
        if gap > max_padding * capacity:
            for length_idx in np.flatnonzero((counts > 0) & (lengths > gap)).tolist():
                cut = Cut(
                    float(
                        gap
                        / capacity
                        * sequences
                        * counts[length_idx]
                        / demand[length_idx]
                    ),
                    gap,
                )
                cuts[length_idx] = max(cut, cuts.get(length_idx, cut))
    return cuts


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation using the revised simplex method with column generation.

    Returns the patterns, one per row, and how often each is used. Every basis is feasible, so stopping early when
    convergence slows only costs a little padding.
    """
    # Perturb the demand slightly to avoid stalling on degenerate pivots.
    perturbed_demand = demand + np.linspace(1e-6, 2e-6, len(demand))
    basis = _initial_basis(lengths, perturbed_demand, capacity)
    lower_bound = perturbed_demand @ lengths / capacity
    for iteration in range(_MAX_PRICINGS):
        if iteration % _PRICINGS_PER_INVERSION == 0:
            inverse = np.linalg.inv(basis.T)
            usage = np.maximum(inverse @ perturbed_demand, 0)
        prices = inverse.sum(axis=0)
        candidates = price_patterns(lengths, prices, capacity)
        best_value = (candidates * prices).sum(axis=1).max()
        # Scaling the prices so that no pattern's value exceeds 1 gives a dual-feasible lower bound (Farley, 1990).
        lower_bound = max(lower_bound, usage.sum() / max(best_value, 1))
        if usage.sum() - lower_bound <= max(_RELATIVE_GAP * lower_bound, _ABSOLUTE_GAP):
            break
        while len(candidates):
            gains = (candidates * inverse.sum(axis=0)).sum(axis=1) - 1
            if gains.max() < (best_value - 1) / 4:
                break
            _pivot(basis, inverse, usage, candidates[gains.argmax()], _MAX_INVERSE)
            candidates = np.delete(candidates, gains.argmax(), axis=0)
    return basis, usage


def _pivot(
    basis: np.ndarray,
    inverse: np.ndarray,
    usage: np.ndarray,
    entering: np.ndarray,
    limit: float,
) -> None:
    """Pivot the ``entering`` pattern into the basis, updating ``basis``, ``inverse`` and ``usage`` in place.

    The pivot is skipped if an entry of the inverse would exceed ``limit`` in magnitude.
    """
    nonzero = np.flatnonzero(entering)
    direction = (inverse[:, nonzero] * entering[nonzero]).sum(axis=1)
    ratios = np.where(
        direction > _MIN_PIVOT, usage / np.maximum(direction, _MIN_PIVOT), np.inf
    )
    leaving = ratios.argmin()
    pivot_row = inverse[leaving] / direction[leaving]
    new_inverse = inverse - np.outer(direction, pivot_row)
    new_inverse[leaving] = pivot_row
    if np.abs(new_inverse).max() <= limit:
        np.maximum(usage - ratios[leaving] * direction, 0, out=usage)
        basis[leaving], inverse[:], usage[leaving] = (
            entering,
            new_inverse,
            ratios[leaving],
        )


def price_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the patterns with the highest total dual price, best first.

    Solves a single unbounded knapsack, then backtracks once for each starting length.
    """
    best_value = np.zeros(capacity + 1)
    backpointers = np.full(capacity + 1, -1)
    for length_idx, (length, price) in enumerate(
        zip(lengths.tolist(), prices.tolist())
    ):
        # Skip pieces dominated by shorter ones. Otherwise add 1, 2, 4, ... copies, which can form any count.
        while length <= capacity and price > best_value[length] + _EPSILON:
            candidate_value = best_value[:-length] + price
            is_better = candidate_value > best_value[length:] + _EPSILON
            np.copyto(best_value[length:], candidate_value, where=is_better)
            np.copyto(backpointers[length:], length_idx, where=is_better)
            length, price = 2 * length, 2 * price
    start_indices = np.argsort(
        -(prices + best_value[capacity - lengths]), kind="stable"
    )[:_COLUMNS_PER_PRICING]
    patterns = np.zeros((len(start_indices), len(lengths)), np.int64)
    for counts, length_idx in zip(patterns, start_indices):
        free_capacity = capacity
        while length_idx >= 0:
            counts[length_idx] += 1
            free_capacity -= lengths[length_idx]
            length_idx = backpointers[free_capacity]
    return patterns


def _initial_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Start from a diagonal basis and pivot in first-fit patterns, using each until one length's demand is met."""
    basis = np.diag(capacity // lengths)
    inverse = np.diag(1 / basis.diagonal())
    usage = demand / basis.diagonal()
    remaining = demand.copy()
    is_active = np.ones(len(lengths), bool)
    while is_active.any():
        counts = _first_fit_decreasing(
            lengths, np.maximum(remaining, 1).astype(np.int64) * is_active, capacity
        )
        max_uses = np.where(counts > 0, remaining / np.maximum(counts, 1), np.inf)
        is_active[max_uses.argmin()], remaining = False, np.maximum(
            remaining - max_uses.min() * counts, 0
        )
        _pivot(basis, inverse, usage, counts, _MAX_FIRST_INVERSE)
    return basis


def _first_fit_decreasing(
    lengths: np.ndarray, remaining: np.ndarray, free_capacity: int
) -> np.ndarray:
    counts = np.zeros_like(remaining)
    while len(
        candidates := np.flatnonzero((counts < remaining) & (lengths <= free_capacity))
    ):
        length_idx = candidates[-1]
        counts[length_idx] = min(
            remaining[length_idx], free_capacity // lengths[length_idx]
        )
        free_capacity -= counts[length_idx] * lengths[length_idx]
    return counts
