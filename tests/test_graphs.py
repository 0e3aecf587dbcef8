"""Tests comparing graph jobs with brute-force results on the test datasets and worst-case topologies."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from logtally.catalog import QUERIES
from logtally.operators import graphs, similar_sets
from tests import brute_force
from tests.helpers import (
    disable_broadcast_and_coalescing,
    assert_same_rows,
    get_executed_plan,
    collect_sorted,
)
from tests.invented import make_df

EDGE_SCHEMA = "source string, target string"


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def followed_links(data_dir):
    return [
        (row.referring_page, row.resource)
        for row in brute_force.parsed_rows(data_dir)
        if row.is_page_view
    ]


def groups_by_node(components_df):
    groups = defaultdict(set)
    for node, label in collect_sorted(components_df):
        groups[label].add(node)
    return {node: group for group in groups.values() for node in group}


def test_page_importance(spark, data_dir):
    edges = [
        (source, target)
        for source, target in followed_links(data_dir)
        if source not in (None, target)
    ]
    ranks = dict(collect_sorted(QUERIES["page_importance"](spark, data_dir)))
    assert ranks == pytest.approx(brute_force.page_rank(edges), rel=1e-3)
    assert sum(ranks.values()) == pytest.approx(1, abs=1e-12)


def test_page_rank_with_hub_rank_sink_and_chain(spark):
    edges = [("hub", f"leaf{n}") for n in range(300)] + [
        ("leaf0", "a"),
        ("a", "b"),
        ("b", "a"),
        ("c30", "hub"),
    ]
    edges += pairwise(f"c{n}" for n in range(31))
    with disable_broadcast_and_coalescing(spark):
        ranks = collect_sorted(
            graphs.page_rank(
                make_df(
                    spark, [(*edge, 1) for edge in edges], f"{EDGE_SCHEMA}, weight int"
                )
            )
        )
    assert dict(ranks) == pytest.approx(brute_force.page_rank(edges), rel=1e-3)


def test_click_depth(spark, data_dir):
    edges = followed_links(data_dir)
    shortest_paths = brute_force.shortest_paths(edges, "/")
    pages = {"/", *(page for edge in edges for page in edge)} - {None}
    expected = [(page, *shortest_paths.get(page, (None, None))) for page in pages]
    assert_same_rows(QUERIES["click_depth"](spark, data_dir), expected)


def test_shortest_paths_on_deep_layered_graph(spark):
    rng = random.Random(0)
    layer_pairs = [
        (n, n + rng.choice([1, 1, 2, 0, -3])) for n in range(25) for _ in range(6)
    ]
    edges = {
        (f"{rng.choice('ab')}{n}", f"{rng.choice('ab')}{m}") for n, m in layer_pairs
    } | {("island", "a0")}
    edges |= set(pairwise(f"a{n}" for n in range(30)))
    paths_df = graphs.shortest_paths(
        make_df(spark, list(edges), EDGE_SCHEMA), "a0"
    ).select("node", "depth", "via")
    assert_same_rows(
        paths_df,
        [
            (node, *path)
            for node, path in brute_force.shortest_paths(edges, "a0").items()
        ],
    )


def test_shortest_paths_converge_quickly_on_long_chain_with_random_names(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "staged_size", Mock(wraps=graphs.staged_size))
    pages = [f"/list/{n}/" for n in random.Random(0).sample(range(10**9), 3_000)]
    edges = {
        *pairwise(pages),
        *pairwise(reversed(pages)),
        *((page, "/help") for page in pages),
    }
    paths_df = graphs.shortest_paths(make_df(spark, list(edges), EDGE_SCHEMA), pages[0])
    assert_same_rows(
        paths_df, [*zip(pages, range(3_000), [None, *pages]), ("/help", 1, pages[0])]
    )
    assert graphs.staged_size.call_count < 30


def test_page_rank_does_not_reshuffle_edges(spark, monkeypatch):
    plans, original_stage = [], graphs.stage

    def record_plan_and_stage(df):
        plans.extend([get_executed_plan(df)] if "inflow" in df.columns else [])
        return original_stage(df)

    monkeypatch.setattr(graphs, "stage", record_plan_and_stage)
    with disable_broadcast_and_coalescing(spark):
        graphs.page_rank(
            make_df(spark, [("a", "b", 1), ("b", "c", 1)], f"{EDGE_SCHEMA}, weight int")
        )
    shuffles = [
        line
        for line in "\n".join(plans).splitlines()
        if "Exchange hashpartitioning(source" in line
    ]
    assert shuffles and not any("ENSURE_REQUIREMENTS" in line for line in shuffles)


def test_identity_groups(spark, data_dir):
    rows = [row for row in brute_force.parsed_rows(data_dir) if row.client_ip]
    hits = Counter(row.client_ip for row in rows)
    last_client_by_user = {row.user_name: row.client_ip for row in rows}
    groups = brute_force.connected_components(
        hits,
        [(r.client_ip, last_client_by_user[r.user_name]) for r in rows if r.user_name],
    )
    expected = [
        (client, min(group), len(group), sum(map(hits.get, group)))
        for client, group in groups.items()
    ]
    assert_same_rows(QUERIES["visitor_identity_groups"](spark, data_dir), expected)


def test_connected_components_with_long_chain_star_and_isolated_nodes(spark):
    edges = [
        *pairwise(f"c{n:04}" for n in range(500)),
        *(("hub", f"s{n}") for n in range(300)),
        ("x", "x"),
    ]
    nodes = {node for edge in edges for node in edge} | {"alone"}
    with disable_broadcast_and_coalescing(spark):
        components_df = graphs.with_component(
            make_df(spark, [(n,) for n in nodes], "n string"),
            "n",
            make_df(spark, edges, EDGE_SCHEMA),
        )
        assert groups_by_node(components_df) == brute_force.connected_components(
            nodes, edges
        )


def test_scan_campaigns(spark, data_dir):
    resources_by_client = defaultdict(set)
    for row in brute_force.parsed_rows(data_dir):
        if row.status == "404" and row.resource is not None:
            resources_by_client[row.client_ip].add(row.resource)
    groups = brute_force.similar_set_components(
        {c: s for c, s in resources_by_client.items() if len(s) >= 10}, Fraction(1, 2)
    )
    expected = [
        (client, len(resources_by_client[client]), min(group), len(group))
        for client, group in groups.items()
    ]
    assert any(size > 1 for *_, size in expected)
    assert_same_rows(QUERIES["scan_campaigns"](spark, data_dir), expected)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(2, 3)])
def test_set_similarity_clusters_match_brute_force(spark, monkeypatch, threshold):
    for name, value in {"CROWD": 10, "SETS_PER_TILE": 7, "ITEMS_PER_CHUNK": 5}.items():
        monkeypatch.setattr(similar_sets, name, value)
    rng = random.Random(3)
    sets = {
        f"near{n}": set(
            rng.sample(range(n % 9 * 20, n % 9 * 20 + 30), rng.randrange(8, 19))
        )
        for n in range(250)
    }
    sets |= {f"crowd{n}": set(rng.sample(range(500, 520), 16)) for n in range(150)}
    sets |= {f"copy{n}": set(range(600, 612)) for n in range(200)}
    sets |= {
        "half": set(range(1000, 1400)),
        "whole": set(range(1000, 1800)),
        "under": set(range(1401, 1800)),
    }
    rows = [(owner, str(item)) for owner, items in sets.items() for item in items]
    members_df = make_df(spark, rows, "owner string, item string")
    components_df = similar_sets.cluster_similar_sets(members_df, threshold).select(
        "owner", "component"
    )
    assert groups_by_node(components_df) == brute_force.similar_set_components(
        sets, threshold
    )


def test_scanners_sharing_wordlist_generate_few_candidate_pairs(spark, monkeypatch):
    candidate_dfs = []
    generate_pairs = similar_sets._pairs_across_groups
    monkeypatch.setattr(similar_sets, "CROWD", 10)
    monkeypatch.setattr(
        similar_sets,
        "_pairs_across_groups",
        lambda *args: candidate_dfs.append(generate_pairs(*args)) or candidate_dfs[0],
    )
    rng = random.Random(0)
    rows = [
        (str(owner), str(item))
        for owner in range(2_000)
        for item in rng.sample(range(1_000), 30)
    ]
    components_df = similar_sets.cluster_similar_sets(
        make_df(spark, rows, "owner string, item string"), Fraction(1, 2)
    )
    assert components_df.select("component").distinct().count() == 2_000
    # Using single prefix items as the join key would generate 1.6 million candidate pairs.
    assert (
        candidate_dfs[0].filter(col("set_id") != col("other.set_id")).count() < 160_000
    )
