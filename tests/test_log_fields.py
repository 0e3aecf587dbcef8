"""Each field of a line is read by its own rule. The damaged lines here are made up for the test."""

import random
from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logtally.catalog import load_query_sql
from logtally.functions.log_fields import COMBINED_FIELDS, COMMON_FIELDS
from logtally.sources.access_log import parse_log, read_log
from tests import invented
from tests.helpers import assert_same_rows, collect_sorted, run_sql

T = "[19/Dec/2020:10:00:00 +0100]"
DAY = date(2020, 12, 19)
GET = f'h - - {T} "GET /a HTTP/1.1"'

# Each case is a raw line and its expected client_ip, n_tokens, method, path, status, bytes_raw, bytes and log_date.
MALFORMED_LINES = [
    ("", "", 1, None, None, None, None, None, None),
    ("   ", None, 0, None, None, None, None, None, None),
    (f" {GET} 200 5", "", 11, "GET", "/a", "200", "5", 5, DAY),
    ("h truncated", "h", 2, None, None, None, None, None, None),
    (f'h - - {T} "-" 408 -', "h", 8, "-", None, "408", "-", None, DAY),
    (f'h - - {T} "" 400 0', "h", 8, "", None, "400", "0", 0, DAY),
    (f'h - - {T} ""', "h", 6, None, None, None, None, None, DAY),
    (f'h - - {T} " " 400 0', "h", 9, None, None, "400", "0", 0, DAY),
    (f'h - - {T} "GET " 400 0', "h", 9, "GET", None, "400", "0", 0, DAY),
    (f'h - - {T} "GET  /a HTTP/1.1" 200 5', "h", 11, "GET", "", "200", "5", 5, DAY),
    (f'h - - {T} "GET /a HTTP/1.1', "h", 8, "GET", "/a", None, None, None, DAY),
    (f"{GET} 404", "h", 9, "GET", "/a", "404", None, None, DAY),
    (f"{GET} 200  5", "h", 11, "GET", "/a", "200", "", None, DAY),
    (f"{GET}\t200 +5\t", "h", 9, "GET", "/a", "200", "+5", 5, DAY),
    (f"{GET} 200 5\t x", "h", 11, "GET", "/a", "200", "5\t", None, DAY),
    (f"{GET} 200 -5", "h", 10, "GET", "/a", "200", "-5", -5, DAY),
    (
        f"{GET} 200 9223372036854775808",
        "h",
        10,
        "GET",
        "/a",
        "200",
        "9223372036854775808",
        None,
        DAY,
    ),
    (
        f'h - - {T} "GET /a\\"b HTTP/1.1" 200 5',
        "h",
        10,
        "GET",
        "/a\\",
        "b",
        "HTTP/1.1",
        None,
        DAY,
    ),
    ('h "GET /a" 200 5', "h", 5, "GET", "/a", "200", "5", 5, None),
    (
        'h - - [19/dec/2020:10:00:00 +0100] "GET /a HTTP/1.1" 200 5',
        "h",
        10,
        "GET",
        "/a",
        "200",
        "5",
        5,
        None,
    ),
    (
        'h - - [19/Dec/2020] "GET /a HTTP/1.1" 200 5',
        "h",
        9,
        "GET",
        "/a",
        "200",
        "5",
        5,
        None,
    ),
    (f'h ] - {T} "GET /a HTTP/1.1" 200 5', "h", 10, "GET", "/a", "200", "5", 5, None),
]


def collect_parsed_fields(spark, lines, *columns):
    return [
        row[1:]
        for row in collect_sorted(
            invented.make_parsed_log(spark, lines).select("line_id", *columns)
        )
    ]


def test_malformed_lines_retain_parseable_fields(spark):
    assert (
        collect_parsed_fields(
            spark, [row[0] for row in MALFORMED_LINES], "line", *COMMON_FIELDS
        )
        == MALFORMED_LINES
    )


def test_utc_offset_applies_to_request_time_but_not_log_date(spark):
    cases = {
        "19/Dec/2020:23:59:59 -0700": (DAY, datetime(2020, 12, 20, 6, 59, 59)),
        "19/Dec/2020:00:00:00 +1800": (DAY, datetime(2020, 12, 18, 6)),
        "19/Dec/2020:00:00:00 -0030": (DAY, datetime(2020, 12, 19, 0, 30)),
        "29/Feb/2020:00:00:00 -0000": (date(2020, 2, 29), datetime(2020, 2, 29)),
        "10/Oct/1582:00:00:00 +0000": (date(1582, 10, 10), datetime(1582, 10, 10)),
        "19/Dec/2020:00:00:00 +1801": (DAY, None),
        "19/Dec/2020:24:00:00 +0000": (DAY, None),
        "19/Dec/2020:23:59:60 +0000": (DAY, None),
        "19/Dec/2020:10:00:00": (DAY, None),
        "19/Dec/2020:10:00:00 +0000 ": (DAY, None),
        "29/Feb/2021:00:00:00 +0000": (None, None),
        "00/Dec/2020:00:00:00 +0000": (None, None),
        "9/Dec/2020:00:00:00 +0000": (None, None),
        "19/Dez/2020:00:00:00 +0000": (None, None),
        "19/Dec/0000:00:00:00 +0000": (None, None),
        "١٩/Dec/2020:00:00:00 +0000": (None, None),
    }
    assert collect_parsed_fields(
        spark, [f"[{timestamp}]" for timestamp in cases], "log_date", "request_time"
    ) == list(cases.values())


def test_parses_combined_log_format_fields(spark):
    cases = {
        f'h - ann {T} "GET /a?b?c HTTP/2" 200 5 "https://www.site.example/p?x" "A/1 b" "more"': (
            *(
                "ann",
                "HTTP/2",
                "/a",
                "b?c",
                "https://www.site.example/p?x",
                "A/1 b",
                "/p",
            ),
        ),
        f'h - - {T} "GET /a?" 200 5 "-" ""': (None, None, "/a", "", None, None, None),
        f'h - ann x {T} "GET  /a" 200 5 "https://wwwxsite.example/': (
            *(None, "/a", "", None, "https://wwwxsite.example/", None, None),
        ),
    }
    columns = (
        "user_name",
        "protocol",
        "resource",
        "query_string",
        "referrer",
        "agent",
        "referring_page",
    )
    assert collect_parsed_fields(spark, cases, *columns) == list(cases.values())


def test_line_column_and_site_are_configurable(spark):
    lines_df = invented.make_df(
        spark, [(invented.line(referrer="http://a.test/x"),), (None,)], "raw string"
    )
    assert collect_sorted(
        parse_log(lines_df, "raw", site="http://a.test").select("referring_page")
    ) == [(None,), ("/x",)]


def assert_patterns_agree_with_splitting(spark, output_dir, lines):
    data_dir = invented.write_tables(
        output_dir, access_log=invented.make_log_rows(lines)
    )
    columns = ["line_id", "line", *COMMON_FIELDS, *COMBINED_FIELDS, "referring_page"]
    expected = run_sql(data_dir, load_query_sql("parsed_log")).select(columns)
    assert expected.num_rows == len(lines)
    assert_same_rows(
        read_log(spark, data_dir).select(columns), collect_sorted(expected)
    )


def test_parses_lines_with_multiple_corruptions(spark, tmp_path):
    rng = random.Random(0)
    lines = [
        invented.line(path="/a?b", user="ann", referrer=f"{invented.SITE}/p?q"),
        f"{GET} 200 5",
    ] * 10_000
    for _ in range(3):
        lines = [
            invented.corrupt_line(line, rng) if rng.random() < 0.6 else line
            for line in lines
        ]
    assert_patterns_agree_with_splitting(spark, tmp_path, lines)


FRAGMENTS = st.sampled_from(
    [" ", '"', "\t", "\x00", "[", "]", "?", "-", "+", "5", "a", " ", T, invented.SITE]
)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.lists(FRAGMENTS, max_size=14).map("".join), min_size=100, max_size=100)
)
def test_parses_arbitrary_delimiter_combinations(spark, tmp_path_factory, lines):
    assert_patterns_agree_with_splitting(spark, tmp_path_factory.mktemp("mix"), lines)


@pytest.mark.parametrize("filler", ["\x00", " ", '"', "a", "[", "5"])
def test_very_long_lines_are_not_truncated(spark, tmp_path, filler):
    padding = filler * 300_000
    lines = [
        padding,
        f'h "GET /{padding}x" 200 5',
        f"{GET} {padding}x {padding}",
        f"{GET} 200 5{padding}x",
        f"{GET} 2{padding}0 5",
    ]
    assert_patterns_agree_with_splitting(spark, tmp_path, lines)
