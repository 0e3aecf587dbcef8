"""Tests for route, section and visit cases not covered by the SQL parity tests."""

import random
import string
from collections import Counter
from uuid import UUID

import pytest

from logtally.catalog import QUERIES, load_query_sql
from logtally.operators import ordering
from logtally.plans.traffic import content
from logtally.plans.traffic.routes import route_templates
from logtally.plans.visits import attribution, journeys
from tests.brute_force import parsed_rows
from tests.helpers import (
    disable_broadcast_and_coalescing,
    assert_same_rows,
    collect_sorted,
    run_sql,
)
from tests.invented import make_df, line, make_parsed_log


def test_route_templates_are_inferred_from_generated_paths(spark):
    rng = random.Random(0)

    def render_path(template):
        slug = "".join(rng.choices(string.ascii_lowercase, k=8))
        return template.format(
            id=rng.randrange(10**9), slug=slug, uuid=UUID(int=rng.getrandbits(128))
        )

    hits = {
        "/item/{id}": 30,
        "/users/{slug}/profile": 40,
        "/users/{slug}/posts/{id}.html": 25,
        "/users/login/": 900,
    }
    hits |= {
        "/blog/{slug}-{id}.html": 5,
        "/files/{uuid}.zip": 3,
        "/img/{slug}.png": 20,
        "/about.html": 2,
        "/": 9,
    }
    hits |= {"": 1, "*": 1, "//../é": 1}
    lines = [
        line(path=f"{render_path(template)}?n={n}")
        for template, count in hits.items()
        for n in range(count)
    ]
    result_df = route_templates(make_parsed_log(spark, [*lines, "no request"]))
    assert_same_rows(
        result_df.select("route_template", "hits", "total_bytes"),
        [(t, n, 10 * n) for t, n in hits.items()],
    )


@pytest.mark.parametrize(
    "folder, most_per_resource", [("medium_dir", 0.15), ("awkward_dir", 1)]
)
def test_routes_account_for_every_request(spark, request, folder, most_per_resource):
    data_dir = request.getfixturevalue(folder)
    rows = [row for row in parsed_rows(data_dir) if row.resource is not None]
    templates, hits, resource_counts, byte_totals, _ = zip(
        *collect_sorted(QUERIES["route_template_discovery"](spark, data_dir))
    )
    assert sum(hits) == len(rows) and sum(byte_totals) == sum(
        row.bytes or 0 for row in rows
    )
    assert sum(resource_counts) == len({row.resource for row in rows})
    assert (
        len(set(templates))
        == len(templates)
        <= most_per_resource * sum(resource_counts)
    )


def test_sibling_directories_with_same_routes_are_merged(spark):
    paths = [
        f"/shop/{name}/item-{n}.html"
        for name in ("toys", "tools", "tea")
        for n in range(2)
    ]
    paths += [
        "/shop/toys/",
        "/shop/tools/",
        "/shop/tea/",
        "/help/old/7",
        "/help/new/7",
        "/a/1",
        "/b/1",
        "/c/1",
    ]
    result_df = route_templates(
        make_parsed_log(spark, [line(path=path) for path in paths])
    ).select("route_template", "hits")
    unmerged = [
        "/shop/toys/",
        "/shop/tools/",
        "/shop/tea/",
        "/help/old/{id}",
        "/help/new/{id}",
        "/a/{id}",
        "/b/{id}",
    ]
    assert_same_rows(
        result_df,
        [
            ("/shop/{slug}/{slug}-{id}.html", 6),
            ("/c/{id}", 1),
            *((route, 1) for route in unmerged),
        ],
    )


def test_section_traffic_matches_longest_prefix_among_many_sections(spark):
    sections = [
        ("/a/", "outer"),
        ("/a/b/", "inner"),
        ("/a/b/c/", "outer"),
        *((f"/n/{n}", f"n{n}") for n in range(900)),
    ]
    requests = [
        ("x", "/a/"),
        ("x", "/a/b/c/d"),
        ("y", "/a/b/"),
        ("y", "/n/8999"),
        ("z", "/a"),
        ("z", "/n/"),
    ]
    log_df = make_parsed_log(
        spark, [line(client, path=path) for client, path in requests]
    )
    result_df = content.section_traffic(
        log_df, make_df(spark, sections, "site_sections")
    )
    assert collect_sorted(result_df) == [
        (None, 2, 1, 20),
        ("inner", 1, 1, 10),
        ("n899", 1, 1, 10),
        ("outer", 2, 1, 20),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "entry_exit_pages",
        "frequent_page_trails",
        "pages_viewed_together",
        "checkout_funnel",
    ],
)
def test_visits_spanning_multiple_blocks_match_sql(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(ordering, "BLOCK_SIZE", 2)
    monkeypatch.setattr(journeys, "BLOCK_SIZE", 2)
    assert_same_rows(
        QUERIES[name](spark, awkward_dir),
        collect_sorted(run_sql(awkward_dir, load_query_sql(name))),
    )


def test_page_view_advances_at_most_one_funnel_stage(spark):
    visits = {
        "a": ["/a/b/"],
        "b": ["/a/b/", "/x/", "/a/b/"],
        "c": ["/a/b/", "/a/"],
        "d": ["/x/"],
    }
    log_df = make_parsed_log(
        spark,
        [line(client, path=path) for client, paths in visits.items() for path in paths],
    )
    assert collect_sorted(
        journeys.funnel(log_df, ["/a/", "/a/b/", "/c/"]).drop("utc_month")
    ) == [(1, 3), (2, 1), (3, 0)]


def test_cache_hit_curve_matches_lru_simulation(spark):
    rng = random.Random(0)
    capacities = [1, 2, 7, 40, 150, 1_000]
    paths = [
        f"/{rng.choice([0, rng.randrange(20), rng.randrange(300)])}"
        for _ in range(4_000)
    ]
    lru_stack, hits, bytes_saved = [], Counter(), Counter()
    for size, path in enumerate(paths):
        for capacity in capacities:
            hits[capacity] += path in lru_stack[:capacity]
            bytes_saved[capacity] += size * (path in lru_stack[:capacity])
        lru_stack = [path, *(other for other in lru_stack if other != path)]
    log_df = make_parsed_log(
        spark,
        [
            *(line(at=n // 3, path=path, size=n) for n, path in enumerate(paths)),
            line(status=304),
        ],
    )
    with disable_broadcast_and_coalescing(spark):
        result_df = content.cache_hit_curve(log_df.union(log_df), capacities)
        assert_same_rows(
            result_df,
            [
                (size, 4_000, sum(range(4_000)), hits[size], bytes_saved[size])
                for size in capacities
            ],
        )


def test_attribution_lookback_is_exactly_thirty_days_and_includes_checkout(spark):
    def make_page_view(client, offset, referrer_host, path="/"):
        return line(client, at=offset, path=path, referrer=f"https://{referrer_host}/")

    lookback = 30 * 86_400
    checkout_path = "/checkout/done.html"
    lines = [
        make_page_view("a", -lookback - 1, "old"),
        make_page_view("a", -lookback, "edge"),
        make_page_view("a", -5, "Mid"),
        make_page_view("a", -4, "mid"),
    ]
    lines += [
        make_page_view("a", 0, "own", checkout_path),
        make_page_view("a", 0, "after"),
        make_page_view("b", 0, "www.site.example", checkout_path),
    ]
    result_df = attribution.attribute_checkouts(make_parsed_log(spark, lines))
    assert collect_sorted(result_df) == [
        (None, 1, 1, 1),
        ("edge", 1, 0, 0.25),
        ("mid", 0, 0, 0.5),
        ("own", 0, 1, 0.25),
    ]
