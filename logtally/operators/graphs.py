"""Graph algorithms over an edge list with ``source`` and ``target`` columns.

High-degree nodes are expected, so every join between edges and nodes is either a size-checked broadcast or
salted. Every iteration starts from a table staged in the shared scratch directory.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from logtally.operators.graph_tasks import as_stars
from logtally.operators.joins import apply_bloom_filter, find_hot_keys, join_lookup
from logtally.session import get_shuffle_partitions
from logtally.sources.scratch import cached_by_key, stage, staged_size

_STEPS_PER_CHECK = 8
_FRONTIERS_PER_MERGE = 8


def with_component(df: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column holding the representative node of each row's connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node merges into the neighbour with
    the lowest hash, so the graph shrinks by a constant factor per iteration, even if it is one long chain.
    Each task first contracts its local components, which avoids a long tail of iterations on a tiny graph.
    """
    mappings = []
    edges = _to_simple_graph(edges)
    while staged_size(edges).rows:
        leaders = stage(_select_leaders(edges, seed=len(mappings)))
        edges = _to_simple_graph(
            _replace_with_leaders(
                _replace_with_leaders(edges, "source", leaders), "target", leaders
            )
        )
        mappings.append(leaders)
    df = df.withColumn("component", col(node))
    if not mappings:
        return df
    final_leaders = reduce(
        lambda acc, mapping: _replace_with_leaders(mapping, "leader", acc),
        reversed(mappings),
    )
    return _replace_with_leaders(df, "component", final_leaders)


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    endpoints = least("source", "target").alias("source"), greatest(
        "source", "target"
    ).alias("target")
    return stage(
        edges.filter(col("source") != col("target")).select(*endpoints).distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node: str) -> Column:
        return xxhash64(lit(seed), node)

    node_type = dict(edges.dtypes)["source"]
    ranked = edges.withColumns(
        {
            f"{endpoint}_priority": priority(endpoint)
            for endpoint in ("source", "target")
        }
    )
    candidates = ranked.mapInArrow(as_stars, f"node {node_type}, leader {node_type}")
    return candidates.groupBy("node").agg(
        F.min(struct(priority("leader"), "leader"))["leader"].alias("leader")
    )


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, leaving nodes without a leader unchanged."""
    lookup = leaders.select(col("node").alias(node_col), col("leader").alias("_leader"))
    joined = join_lookup(df, lookup, [node_col], "left")
    return joined.withColumn(node_col, coalesce("_leader", node_col)).drop("_leader")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank of every ``node`` as ``rank``, within a relative ``tolerance`` of the exact value.

    Edges must be distinct and have a positive ``weight``. A dangling node distributes its rank evenly over all
    nodes. That only scales the solution of ``rank = 1 + damping * inflow``, so this simpler system is iterated
    instead, avoiding a global sum between iterations.

    Any vector is an exact solution if the 1 is replaced by suitable per-node constant terms. The solution is
    monotonic in each term, so their spread bounds every node's relative error and serves as the convergence test.

    The links are partitioned once and cached. Each iteration shuffles only ranks and partial sums.
    """
    nodes, links = _build_indexed_graph(edges)
    ranks = nodes.select(col("id").alias("source"), "salts", lit(1.0).alias("rank"))
    inflow = coalesce(damping * F.sum(col("rank") * col("share")), lit(0.0)).alias(
        "inflow"
    )
    previous_rank, num_salts = (
        F.max(when(col("share").isNull(), col(name))) for name in ("rank", "salts")
    )
    aggs = inflow, previous_rank.alias("previous"), num_salts.alias("salts")
    constant_term = col("previous") - col("inflow")
    convergence_aggs = (
        F.min(constant_term),
        F.max(constant_term),
        avg(constant_term),
        F.sum("previous"),
    )
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    num_partitions = get_shuffle_partitions(edges.sparkSession)
    join_keys = ["source", "salt"]
    with cached_by_key(links, join_keys) as links:
        while True:
            for _ in range(_STEPS_PER_CHECK):
                salted = (
                    ranks.withColumn("salt", all_salts)
                    .repartition(num_partitions, *join_keys)
                    .hint("shuffle_hash")
                )
                inflows = (
                    links.join(salted, join_keys)
                    .groupBy(col("target").alias("source"))
                    .agg(*aggs)
                )
                ranks = inflows.select(
                    "source", "salts", (col("inflow") + 1).alias("rank")
                )
            inflows = stage(inflows)
            min_term, max_term, mean_term, total_rank = inflows.agg(
                *convergence_aggs
            ).first()
            if total_rank is None or max_term <= min_term * (1 + tolerance):
                break
            # Normalising the constant terms to a mean of 1 removes the slowest-decaying error component.
            ranks = inflows.select(
                "source", "salts", (col("inflow") / mean_term + 1).alias("rank")
            )
    ranks = inflows.select(
        col("source").alias("id"),
        ((col("inflow") + mean_term) / total_rank).alias("rank"),
    )
    return nodes.join(ranks, "id").select("node", "rank")


def _build_indexed_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with a numeric ``id``, which is cheaper to shuffle than a name, and the links between ids.

    ``share`` is a link's fraction of its source's outgoing weight. Each node also gets a self-loop with a null
    share, which carries the node and its previous rank through every iteration. The links of a high-degree node
    are spread over ``salts`` salt values; all other nodes have a single salt.
    """
    edges = stage(edges)
    endpoints = edges.select("source", "weight", lit(1)).union(
        edges.select("target", lit(0), lit(0))
    )
    aggs = (
        F.sum("weight").alias("outflow"),
        F.sum("leaving").alias("leaving"),
        count("*").alias("ends"),
    )
    nodes = endpoints.toDF("node", "weight", "leaving").groupBy("node").agg(*aggs)
    nodes = stage(nodes.withColumn("id", monotonically_increasing_id()))
    hot_keys = find_hot_keys(nodes.select("id", col("leaving").alias("count")))
    nodes = nodes.join(broadcast(hot_keys), "id", "left").fillna({"salts": 1})
    source_nodes = nodes.select("node", "id", "outflow", "salts").toDF(
        "source", "source_id", "outflow", "salts"
    )
    target_nodes = nodes.select("node", "id").toDF("target", "target_id")
    edges = join_lookup(
        edges,
        source_nodes,
        ["source"],
        counts=nodes.select("node", "leaving").toDF("source", "count"),
    )
    in_degrees = nodes.select("node", col("ends") - col("leaving")).toDF(
        "target", "count"
    )
    edges = join_lookup(edges, target_nodes, ["target"], counts=in_degrees)
    salt = pmod(F.hash("target_id"), "salts")
    links = edges.select("source_id", salt, "target_id", col("weight") / col("outflow"))
    self_loops = nodes.select("id", lit(0), "id", lit(None))
    return nodes, stage(
        links.union(self_loops).toDF("source", "salt", "target", "share")
    )


def shortest_paths(edges: DataFrame, start: str) -> DataFrame:
    """Return every ``node`` reachable from ``start`` with its ``depth``. Edges must be distinct.

    ``via`` is the node's smallest predecessor on a shortest path.

    Edges are mapped to numeric ids and partitioned once. Each iteration joins them with the frontier (the nodes
    whose depth just improved) and stages only the next frontier. Shortcut edges let it traverse a chain of any
    length in a logarithmic number of iterations.
    """
    is_traversable = (col("source") != col("target")) & (col("target") != start)
    edges = stage(edges.select("source", "target").filter(is_traversable))
    start_df = edges.sparkSession.range(1, numPartitions=1).select(
        lit(start).alias("node")
    )
    nodes = start_df.union(edges.select(explode(array("source", "target")))).distinct()
    nodes = stage(nodes.withColumn("id", monotonically_increasing_id()))
    links = edges
    for endpoint in ("source", "target"):
        links = (
            join_lookup(links, nodes.toDF(endpoint, "id"), [endpoint])
            .withColumn(endpoint, col("id"))
            .drop("id")
        )
    frontier = nodes.filter(col("node") == start).select(
        col("id").alias("source"), lit(0).alias("depth")
    )
    depths = _compute_min_depths(_with_shortcuts(stage(links)), frontier).toDF(
        "id", "depth"
    )
    depths = stage(nodes.join(depths, "id").select("node", "depth"))
    in_edges = join_lookup(edges, depths.toDF("source", "depth"), ["source"])
    predecessor = F.min(struct("depth", "source"))["source"].alias("via")
    return depths.join(
        in_edges.groupBy(col("target").alias("node")).agg(predecessor), "node", "left"
    )


def _with_shortcuts(links: DataFrame) -> DataFrame:
    """Return the links with ``length`` 1, plus shortcuts of length 2, 4, 8, ... built by pointer doubling.

    Shortcuts follow chains of nodes with an in-degree of at most two, as in a paginated list where each page is
    linked from both neighbours. A path is doubled only if exactly one path can precede it without backtracking,
    so the number of paths never grows. Shortcuts represent real paths, so they cannot produce incorrect depths.
    """
    sources = array_distinct(array(F.min("source"), F.max("source"))).alias("sources")
    chain_nodes = (
        links.groupBy("target")
        .agg(sources, count("*").alias("n"))
        .filter(col("n") <= 2)
    )
    chain_edges = chain_nodes.withColumn("source", explode("sources")).select(
        "source", "target", "source", "target"
    )
    paths = stage(chain_edges.toDF("source", "second", "last_but_one", "target"))
    link_dfs = [links.withColumn("length", lit(1))]
    length = 1
    # A simple path twice as long would contain more than `length` subpaths of the current length.
    while staged_size(paths).rows > length:
        first_half = paths.toDF("source", "second", "arrives_from", "middle")
        second_half = paths.toDF("middle", "leaves_for", "last_but_one", "target")
        joined = join_lookup(second_half, first_half, ["middle"]).filter(
            col("arrives_from") != col("leaves_for")
        )
        aggs = (
            F.min("source").alias("source"),
            F.min("second").alias("second"),
            count("*").alias("n"),
        )
        doubled = (
            joined.groupBy("last_but_one", "target").agg(*aggs).filter(col("n") == 1)
        )
        paths = stage(doubled.select(paths.columns))
        length = 2 * length
        link_dfs.append(paths.select("source", "target", lit(length).alias("length")))
    return reduce(DataFrame.unionByName, link_dfs)


def _compute_min_depths(links: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the minimum ``depth`` of each ``source`` reachable from ``frontier``, weighting links by ``length``."""
    hot_keys = broadcast(find_hot_keys(links.groupBy("source").count()))
    num_salts = coalesce("salts", lit(1))
    keys = ["source", "salt"]
    links = (
        links.join(hot_keys, "source", "left")
        .withColumn("salt", pmod(F.hash("target"), num_salts))
        .drop("salts")
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    frontiers = [stage(frontier)]

    def keep_min_depth(depths: DataFrame) -> DataFrame:
        return depths.groupBy("source").agg(F.min("depth").alias("depth"))

    with cached_by_key(links, keys) as links:
        while staged_size(frontiers[-1]).rows:
            salted = (
                frontiers[-1]
                .join(hot_keys, "source", "left")
                .withColumn("salt", all_salts)
            )
            salted = salted.repartition(
                get_shuffle_partitions(links.sparkSession), *keys
            ).hint("shuffle_hash")
            candidates = (
                links.join(salted, keys)
                .select("target", col("depth") + col("length"))
                .toDF("source", "depth")
            )
            visited = reduce(DataFrame.union, frontiers)
            if len(frontiers) > _FRONTIERS_PER_MERGE:
                visited = stage(keep_min_depth(visited))
                frontiers = [visited]
            not_improved = (col("source") == col("seen")) & (
                col("depth") >= col("seen_at")
            )
            candidates = stage(keep_min_depth(candidates))
            seen = apply_bloom_filter(visited, candidates, "source").toDF(
                "seen", "seen_at"
            )
            frontiers.append(
                stage(candidates.join(seen.hint("merge"), not_improved, "left_anti"))
            )
    return keep_min_depth(reduce(DataFrame.union, frontiers))
