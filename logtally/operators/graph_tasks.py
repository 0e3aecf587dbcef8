"""Map-side combiners for graph algorithms, applied to each partition's edges before the next shuffle."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 500_000


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += batch.num_rows
        if n_rows >= EDGES_PER_CHUNK:
            yield pa.Table.from_batches(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(pending)


def _index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct nodes, and each edge's source and target as indexes into that array."""
    endpoints = pa.concat_arrays(
        edges["source"].chunks + edges["target"].chunks
    ).dictionary_encode()
    return endpoints.dictionary, *np.split(endpoints.indices.to_numpy(), 2)


def as_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each connected component in a chunk of edges with a star centred on its minimum-priority node."""
    for edges in _iter_chunks(batches):
        nodes, sources, targets = _index_nodes(edges)
        priority = np.empty(len(nodes), np.int64)
        priority[sources], priority[targets] = (
            edges["source_priority"],
            edges["target_priority"],
        )
        priority_order = np.argsort(priority)
        rank = np.argsort(priority_order)
        source_roots = rank[sources]
        target_roots = rank[targets]
        parent = np.arange(len(nodes))
        while (source_roots != target_roots).any():
            np.minimum.at(
                parent,
                np.maximum(source_roots, target_roots),
                np.minimum(source_roots, target_roots),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
            source_roots = parent[source_roots]
            target_roots = parent[target_roots]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes.take(priority_order[parent[rank]])}
        )
