"""Brute-force reference implementations for job results that cannot be expressed in SQL."""

import bz2
import gzip
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from logtally.catalog import load_query_sql
from logtally.sources.tables import table_path
from tests.helpers import run_sql


def read_table_rows(data_dir, name):
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(table_path(data_dir, name)).to_pylist()
    ]


@cache
def parsed_rows(data_dir):
    """Return the rows of ``access_log`` as parsed by the reference SQL."""
    return [
        SimpleNamespace(**row)
        for row in run_sql(data_dir, load_query_sql("parsed_log")).to_pylist()
    ]


def file_lines(name, content):
    """Return the lines of a file, or ``None`` if it is a corrupt archive."""
    decompress = {"gz": gzip.decompress, "bz2": bz2.decompress}.get(
        name.rpartition(".")[2], bytes
    )
    try:
        text = (
            decompress(content)
            .decode(errors="replace")
            .removeprefix("\N{BYTE ORDER MARK}")
        )
    except (EOFError, OSError, ValueError):
        return None
    lines = re.split("\r\n|\r|\n", text)
    return lines if lines[-1] else lines[:-1]


def ngrams(text, n):
    return [
        line[i : i + n]
        for line in re.split("[\r\n]", text or "")
        for i in range(len(line) - n + 1)
    ]


def maximal_substrings(texts, min_lines):
    maximal, n = {}, 1
    while texts:
        counts = Counter(gram for text in texts for gram in set(ngrams(text, n)))
        frequent = {gram: count for gram, count in counts.items() if count >= min_lines}
        for gram in frequent:
            maximal.pop(gram[1:], None)
            maximal.pop(gram[:-1], None)
        maximal.update(frequent)
        texts, n = [
            text for text in texts if not frequent.keys().isdisjoint(ngrams(text, n))
        ], n + 1
    return [(gram, len(gram), count) for gram, count in maximal.items()]


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for source, target in edges:
        smaller, larger = sorted((components[source], components[target]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def similar_set_components(sets, threshold):
    pairs = combinations(sets, 2)
    return connected_components(
        sets,
        [
            (a, b)
            for a, b in pairs
            if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
        ],
    )


def page_rank(edges, damping=0.85):
    """Compute PageRank for a list of (source, target) edges by solving the linear system."""
    page_index = {
        page: i for i, page in enumerate({page for edge in edges for page in edge})
    }
    n = len(page_index)
    adjacency = np.zeros((n, n))
    for source, target in edges:
        adjacency[page_index[target], page_index[source]] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    ranks = np.linalg.solve(
        np.eye(n) - damping * adjacency / adjacency.sum(axis=0),
        np.full(n, (1 - damping) / n),
    )
    return dict(zip(page_index, ranks))


def shortest_paths(edges, start):
    """Return the depth and smallest predecessor of each reachable node, using breadth-first search."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    visited, frontier = {start: (0, None)}, [start]
    while frontier:
        discovered = {}
        for source in sorted(frontier):
            for target in adjacency[source] - visited.keys():
                discovered.setdefault(target, (visited[source][0] + 1, source))
        visited.update(discovered)
        frontier = list(discovered)
    return visited


def roc_auc(scores_and_labels):
    """Return the probability that a positive example scores above a negative one, counting ties as half."""
    positives, negatives = (
        np.array([score for score, label in scores_and_labels if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2
