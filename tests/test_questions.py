"""Tests for the nine standard reports against hand-computed results. All log lines are synthetic."""

import pytest
from pyspark.errors import PySparkException

from logtally.plans.reports import combined, questions
from tests.helpers import sort_rows, collect_sorted, settings
from tests.invented import make_df, line, make_parsed_log
from tests.test_log_fields import MALFORMED_LINES

WELL_FORMED_LINES = """\
96.32.128.5 - - [19/Dec/2020:08:00:00 -0700] "GET /images/smilies/a.png HTTP/1.1" 200 100
96.32.128.5 - - [19/Dec/2020:23:59:59 -0700] "GET /index.html HTTP/1.1" 404 50
96.32.128.5 - - [19/Dec/2020:09:00:00 -0700] "HEAD /index.html HTTP/1.1" 304 -
96.32.128.5 - - [16/Jan/2022:00:00:01 +0100] "POST /login HTTP/1.1" 200 1000 "-" "agent/1.0"
192.0.2.1 - - [16/Jan/2022:10:00:00 +0100] "GET /index.html HTTP/1.1" 200 3000000000
192.0.2.1 - - [16/Jan/2022:10:00:01 +0100] "GET /images/smilies/b.png?v=2 HTTP/1.1" 404 7
192.0.2.1 - - [20/Dec/2020:00:30:00 +0100] "GET /images/smilies HTTP/1.1" 301 404
96.32.128.50 - - [16/Jan/2022:11:00:00 +0100] "GET /index.html?x=1 HTTP/1.1" 200 -
96.32.128.50 - - [19/Dec/2020:12:00:00 +0000] "POST /login HTTP/1.1" 200 25 77 88
192.0.2.2 - - [17/Jan/2022:00:10:00 +0100] "GET /old/images/smilies/c.png HTTP/1.1" 200 9
""".splitlines()

WELL_FORMED_EXPECTED_RESULTS = {
    "hits_for_path_prefix": [("hits", 2)],
    "hits_for_client": [("96.32.128.5", 4)],
    "hits_by_method": [("GET", 7), ("HEAD", 1), ("POST", 2)],
    "most_hit_path": [("/index.html", 3)],
    "most_active_client": [("96.32.128.5", 4)],
    "hits_for_status": [("404", 2)],
    "bytes_on_date": [("data", 175)],
    "top_clients_with_bytes": [
        ("96.32.128.5", 4, 1150),
        ("192.0.2.1", 3, 3000000411),
        ("96.32.128.50", 2, 25),
    ],
    "bytes_on_date_with_status": [("data", 3000001000)],
}

MALFORMED_EXPECTED_RESULTS = {
    "hits_by_method": [("", 1), ("-", 1), ("GET", 15)],
    "most_hit_path": [("/a", 12)],
    "most_active_client": [("h", 19)],
    "hits_for_status": [("404", 1)],
    "bytes_on_date": [("data", 10)],
    "top_clients_with_bytes": [("h", 14, 20), ("", 1, 5)],
}

PARAMETRIZE_LOGS = pytest.mark.parametrize(
    "lines, answers",
    [
        (WELL_FORMED_LINES, WELL_FORMED_EXPECTED_RESULTS),
        ([row[0] for row in MALFORMED_LINES], MALFORMED_EXPECTED_RESULTS),
        ([], {}),
    ],
    ids=["well-formed", "damaged", "empty"],
)


def run_query(spark, spec, lines):
    result_df = spec.answer_lines(
        make_df(spark, [(text,) for text in lines], "line string")
    )
    return [tuple(row) for row in spec.in_report_order(result_df).collect()]


@PARAMETRIZE_LOGS
def test_each_report_individually(spark, lines, answers):
    for spec in questions.default_report_specs():
        assert run_query(spark, spec, lines) == answers.get(spec.name, []), spec.name


@PARAMETRIZE_LOGS
def test_all_reports_in_single_pass(spark, lines, answers):
    combined_rows = collect_sorted(
        combined.compute_all_reports(
            make_parsed_log(spark, lines), questions.default_report_specs()
        )
    )
    without_nulls = [
        tuple(value for value in row if value is not None) for row in combined_rows
    ]
    assert without_nulls == sort_rows(
        (name, *row) for name, rows in answers.items() for row in rows
    )


def test_ties_are_broken_by_smallest_key_in_byte_order(spark):
    assert run_query(
        spark, questions.most_hit_path(), [line(path="/😀"), line(path="/！")]
    ) == [("/！", 1)]
    assert run_query(
        spark, questions.most_active_client(), [line("9.0.0.1"), line("10.0.0.1")]
    ) == [("10.0.0.1", 1)]
    lines = [line(client, size=size) for client, size in zip("dcba", (9, 8, 7, 6))]
    assert run_query(spark, questions.top_clients_with_bytes(), lines) == [
        ("a", 1, 6),
        ("b", 1, 7),
        ("c", 1, 8),
    ]
    assert len(run_query(spark, questions.top_clients_with_bytes(k=None), lines)) == 4


def test_missing_size_is_distinct_from_zero(spark):
    assert run_query(spark, questions.bytes_on_date(), [line(size="-")]) == []
    assert run_query(spark, questions.bytes_on_date(), [line(size=0)]) == [("data", 0)]
    assert run_query(
        spark, questions.top_clients_with_bytes(), [line("a", size="-")]
    ) == [("a", 1, 0)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_totals_are_exact_within_int64_and_raise_on_overflow(spark, ansi):
    max_int64 = 2**63 - 1
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        lines = [line(size=max_int64), line(size=max_int64), line(size=-max_int64)]
        assert run_query(spark, questions.bytes_on_date(), lines) == [
            ("data", max_int64)
        ]
        for spec in (questions.bytes_on_date(), questions.top_clients_with_bytes()):
            with pytest.raises(PySparkException, match="64 bits"):
                run_query(spark, spec, lines[:2])


def test_path_prefix_is_matched_literally(spark):
    lines = [line(path="/a_b%/x"), line(path="/axbb/x"), line(path="/A_b%/x")]
    assert run_query(spark, questions.hits_for_path_prefix("/a_b%"), lines) == [
        ("hits", 1)
    ]
    assert run_query(spark, questions.hits_for_path_prefix(""), lines) == [("hits", 3)]


def test_ranking_requires_positive_k(spark):
    with pytest.raises(ValueError):
        questions.top_clients_with_bytes(k=0)
