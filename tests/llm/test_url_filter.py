"""URL filtering against trying every rule on every URL. The addresses are made up for the test."""

import random
import re

from logtally.llm import queries
from logtally.llm.url_filter import (
    filter_urls,
    index_rules,
    build_pattern_rules,
    build_site_rules,
)
from tests.helpers import (
    disable_broadcast_and_coalescing,
    assert_same_rows,
    collect_sorted,
)
from tests.invented import make_df
from tests.llm.samples import (
    assert_no_python_udfs,
    read_records,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def make_pages_df(spark, urls):
    return make_df(spark, list(enumerate(urls)), "page_id bigint, url string")


def expected_filter_result(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (h + p, verdict)
        for verdict, h, p in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        host,
        path,
        *max(
            matching_rules,
            key=lambda rule: (len(rule[0]), rule[1], rule[0]),
            default=(None, "allow"),
        ),
    )


def test_corpus_url_verdicts_match_reference(spark, medium_dir):
    result_df = queries.url_verdicts(spark, medium_dir)
    expected = [
        (p["page_id"], *expected_filter_result(p["url"], queries.SITE_RULES))
        for p in read_records(medium_dir, "pages")
    ]
    assert_same_rows(result_df.select(*RESULT_COLUMNS), expected)
    assert_no_python_udfs(result_df)


def test_edge_case_urls_and_many_rules_without_broadcast_joins(spark):
    rng = random.Random(0)
    hosts = ["org", "example.org", "a.com", "b.a.com", "é.fr"]
    paths = ["", "/", "/e", "/en/", "/en/1", "/A*", "/a+b"]
    rules = [
        *queries.SITE_RULES,
        *((rng.choice(["allow", "block"]), h, p) for h in hosts for p in paths[::2]),
    ]
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://x.org?/es/",
        "a://b://example.org/es/",
    ]
    urls += [
        "http://example.org:80/es/",
        "http://u@EXAMPLE.org/es/",
        "http://É.fr/",
        "http://x\n.org/\n#y",
    ]
    parts = ["https://"], ["", "x", "W."], hosts, paths, ["", "2", "?q", "#/"]
    urls += ["".join(map(rng.choice, parts)) for _ in range(400)] + [
        "http://hot.com/de/"
    ] * 200
    with disable_broadcast_and_coalescing(spark):
        result_df = filter_urls(
            make_pages_df(spark, urls), build_site_rules(spark, rules)
        ).select(*RESULT_COLUMNS)
        assert_same_rows(
            result_df,
            [(n, *expected_filter_result(url, rules)) for n, url in enumerate(urls)],
        )


def test_pattern_rules_block_and_allow_matching_urls(spark):
    patterns = [
        "||ads.",
        "^casino^",
        "/*.exe|",
        "pok",
        "|a.net/x",
        "@@^casino^*history",
        None,
        "",
    ]
    cases = {
        "http://ads.x.net/": ("block", "||ads."),
        "http://eu.ads.x.net/": ("block", "||ads."),
        "http://roads.x.net/ads.html": ("allow", None),
        "http://x.net/best-CASINO": ("block", "^casino^"),
        "http://x.net/casinos": ("allow", None),
        "http://x.net/casino/a-history": ("allow", "@@^casino^*history"),
        "http://x.net/a/b.exe": ("block", "/*.exe|"),
        "http://x.net/b.exe.txt": ("allow", None),
        "http://x.net/spoken": ("block", "pok"),
        "http://a.net/xy": ("block", "|a.net/x"),
        "http://b.a.net/xy": ("allow", None),
        "http://ads.org/": ("allow", None),
    }
    rules = build_pattern_rules(spark, patterns).union(
        build_site_rules(spark, [("allow", "org", "/")])
    )
    result_df = filter_urls(
        with_conflicting_columns(
            make_pages_df(spark, cases), "host verdict row address token by"
        ),
        rules,
    )
    assert_same_rows(
        result_df.select("url", "verdict", "pattern"),
        [(url, *outcome) for url, outcome in cases.items()],
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    token_counts = make_df(
        spark,
        [("com", 900), ("shop", 40), ("cart", 7), ("", 1_000)],
        "token string, count bigint",
    )
    index = index_rules(
        build_pattern_rules(spark, ["||shop.com/cart^", "||shop.com/cart", "cart"]),
        token_counts,
    )
    expected = [("cart", ""), ("||shop.com/cart", "shop"), ("||shop.com/cart^", "cart")]
    assert collect_sorted(index.select("name", "token")) == expected


def test_handles_duplicate_rows_empty_rules_and_empty_input(spark):
    duplicates_df = make_df(
        spark, [(None, "http://a/b")] * 2, "page_id bigint, url string"
    )
    result_df = filter_urls(
        duplicates_df, build_site_rules(spark, []), default="block"
    ).select(*RESULT_COLUMNS)
    assert collect_sorted(result_df) == [(None, "a", "/b", None, "block")] * 2
    assert (
        collect_sorted(
            filter_urls(make_pages_df(spark, []), build_pattern_rules(spark))
        )
        == []
    )
