"""Quarantine and repair. The damage to these lines is made up for the test."""

import json
import random
import subprocess
import sys
from datetime import date
from pathlib import Path

from logtally.catalog import QUERIES
from logtally.plans.ingest.quarantine import split_log
from logtally.plans.ingest.repair import repair_lines
from logtally.sources.access_log import parse_log, read_log
from tests.helpers import assert_same_rows, collect_sorted
from tests.invented import SITE, line, make_parsed_log

FIELDS = "client_ip user_name request_time method path protocol status bytes referrer agent".split()

# Event logging can only be enabled at session startup, so this script runs in a separate process.
SPLIT_WITH_EVENT_LOG_SCRIPT = """
import sys
from logtally.plans.ingest.quarantine import split_log
from logtally.session import build_session
from logtally.sources.access_log import read_log

data_dir, folder = sys.argv[1:]
events = {"enabled": "true", "dir": folder, "compress": "false", "rolling.enabled": "false"}
settings = {f"spark.eventLog.{key}": value for key, value in events.items()}
with build_session(settings={"spark.master": "local[1]", **settings}) as spark:
    split_log(read_log(spark, data_dir), f"{folder}/out")
"""


def collect_repaired_rows(spark, lines, *columns):
    return [
        row[2:]
        for row in collect_sorted(
            repair_lines(make_parsed_log(spark, lines)).select(
                "line_id", "piece", *columns
            )
        )
    ]


def test_quarantine_split_preserves_all_input_rows(spark, awkward_dir, tmp_path):
    log_df = read_log(spark, awkward_dir)
    clean_df, quarantined_df = split_log(log_df, str(tmp_path / "out"))
    assert_same_rows(
        clean_df.select("line_id").union(quarantined_df.select("line_id")),
        collect_sorted(log_df.select("line_id")),
    )
    assert clean_df.exceptAll(log_df.select(clean_df.columns)).isEmpty()
    assert {path.name for path in (tmp_path / "out").glob("state=*")} == {
        "state=clean",
        "state=quarantine",
    }


def test_quarantine_split_write_tasks_use_no_execution_memory(awkward_dir, tmp_path):
    command = [sys.executable, "-c", SPLIT_WITH_EVENT_LOG_SCRIPT, awkward_dir, tmp_path]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    (event_log,) = tmp_path.glob("local-*")
    events = map(json.loads, event_log.read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    assert {
        task["Peak Execution Memory"]
        for task in task_metrics
        if task["Output Metrics"]["Records Written"]
    } == {0}


def test_repair_skips_valid_and_unrecoverable_lines(spark):
    no_request_line = line().replace("GET / HTTP/1.1", "-")
    lines = [
        line(),
        line("2001:db8::1"),
        line("a-1.example") + ' "-" 42',
        no_request_line,
        "",
        "  ",
        "[warn] pool is full",
    ]
    assert collect_repaired_rows(spark, lines, "damage") == []


def test_repairs_quoting_spacing_and_format_errors(spark):
    cases = [
        (line(path='/?q=\\"a\\"'), "quoting", line(path="/?q=%22a%22")),
        (line(path='/?q="a"&r'), "quoting", line(path="/?q=%22a%22&r")),
        (line(agent='A \\"B\\" C'), "quoting", line(agent="A %22B%22 C")),
        (line(path="/a b.html"), "spacing", line(path="/a%20b.html")),
        (" " + line(), "spacing", line()),
        (line().replace("GET ", "GET  "), "spacing", line()),
        (line().replace(" 200 10 ", "\t200 +10\t"), "spacing", line()),
        (line().replace("19/Dec", "9/DEC"), "format", line().replace("19/", "09/")),
    ]
    assert collect_repaired_rows(
        spark, [case[0] for case in cases], "damage", "repaired_line"
    ) == [case[1:] for case in cases]


def test_splits_concatenated_lines_at_known_client(spark):
    first = line("192.0.2.1", size=51).removesuffix(' "-" "Test/1"')
    second = line("10.0.0.7", path="/b")
    actual = collect_repaired_rows(
        spark,
        [first + second, second, second[:50] + second],
        "client_ip",
        "path",
        "bytes",
        "damage",
    )
    # The first line's byte count ends at the split point, so it may be truncated.
    assert actual == [
        ("192.0.2.1", "/", None, "glued"),
        *[("10.0.0.7", "/b", 10, "glued")] * 2,
    ]


def test_truncated_fields_are_set_to_null(spark):
    full_line = line(path="/long/path.html")
    lines = [
        full_line[: full_line.index("th.html")],
        full_line[: full_line.index("/1.1")],
        full_line[full_line.index(".html") :],
    ]
    day = date(2020, 12, 19)
    assert collect_repaired_rows(
        spark, lines, "damage", "log_date", "method", "path", "status", "repaired_line"
    ) == [
        ("cut", day, "GET", None, None, None),
        ("cut", day, "GET", "/long/path.html", None, None),
        ("cut", None, None, None, "200", None),
    ]


def test_round_trip_of_lines_concatenated_at_every_offset(spark):
    first_line = line(
        "192.0.2.77",
        5,
        "/first/page.html?x=1",
        304,
        98765,
        "POST",
        "ann",
        f"{SITE}/from/",
        "One/1.0 (a; b)",
    )
    rng = random.Random(0)
    second_lines = [
        line(rng.choice(["10.0.0.7", "2001:db8::7", "host.example"]), offset)
        for offset in range(1, len(first_line) + 1)
    ]
    concatenated = [
        first_line[:offset] + second_line
        for offset, second_line in enumerate(second_lines, 1)
    ]
    actual = collect_sorted(
        repair_lines(make_parsed_log(spark, concatenated + second_lines)).select(
            "line_id", "piece", "repaired_line", *FIELDS
        )
    )
    # One concatenation happens to form a valid hostname, so that line parses as well-formed.
    detectable = {
        offset: text
        for offset, text in enumerate(second_lines, 1)
        if not concatenated[offset - 1].startswith("192.0host.")
    }
    assert {row[0]: row[2] for row in actual} == detectable

    (original,) = collect_sorted(make_parsed_log(spark, [first_line]).select(*FIELDS))
    recovered = [row[3:] for row in actual if row[2] not in second_lines]
    assert len(recovered) > len(first_line) / 2
    assert all(
        value in (None, expected)
        for row in recovered
        for value, expected in zip(row, original)
    )


def test_repairs_very_long_lines_without_truncation(spark):
    long_path = "/" + " a" * 100_000
    lines = [
        line(path=long_path),
        "9" * 300_000,
        '"' * 300_000,
        f"{line()} {long_path}",
    ]
    assert collect_repaired_rows(spark, lines, "path") == [
        (long_path.replace(" ", "%20"),)
    ]


def test_repaired_sample_lines_reparse_to_same_fields(spark, medium_dir):
    repaired_df = QUERIES["repair_damaged_lines"](spark, medium_dir).dropna(
        subset="repaired_line"
    )
    expected = collect_sorted(repaired_df.select(*FIELDS))
    assert len(expected) > 50
    assert_same_rows(
        parse_log(repaired_df.select("repaired_line"), "repaired_line").select(*FIELDS),
        expected,
    )
