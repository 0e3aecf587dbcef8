"""Executor-side functions for counting nested reuses within a block."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def add_nested_counts(reuses: pa.Table, order_by: list[str]) -> pa.Table:
    """Sort by ``order_by`` and increment ``nested`` by the number of preceding rows with a larger ``before``."""
    reuses = reuses.sort_by([(name, "ascending") for name in order_by])
    nested_counts = reuses["nested"].to_numpy() + _count_inversions(
        reuses["before"].to_numpy()
    )
    return reuses.drop_columns("nested").append_column("nested", [nested_counts])


def _count_inversions(values: np.ndarray) -> np.ndarray:
    """Count inversions per element, each at the highest bit where the two ranks differ. Values must be distinct."""
    ranks = np.argsort(np.argsort(values))
    counts = np.zeros(len(values), np.int64)
    order = np.arange(len(values))
    for bit in reversed(range(len(values).bit_length())):
        # Invariant: ranks with equal higher bits are contiguous and in input order; each run starts at its lowest rank.
        high_bits = ranks[order] >> bit
        ones = high_bits & 1
        ones_before = np.cumsum(ones) - ones
        counts[order] += (ones_before - ones_before[(high_bits - ones) << bit]) * (
            1 - ones
        )
        order = order[np.argsort(high_bits, kind="stable")]
    return counts
