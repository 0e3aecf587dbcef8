"""Test the CLI end to end, from raw files to reports."""

import gzip
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import logtally
from logtally import cli
from logtally.plans.reports import combined
from logtally.sources.scratch import get_shared_folder
from logtally.sources.store import Store
from logtally.streaming.totals import DAILY_STATUS
from tests.helpers import collect_sorted
from tests.test_questions import WELL_FORMED_LINES, WELL_FORMED_EXPECTED_RESULTS


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(list(map(str, args)))


@pytest.fixture
def logs(tmp_path):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    (log_dir / "a.log").write_text("\n".join(WELL_FORMED_LINES[:4]))
    (log_dir / "b.log.gz").write_bytes(
        gzip.compress("\r\n".join(WELL_FORMED_LINES[4:]).encode())
    )
    return log_dir


def read_report_text(report_dir):
    assert (report_dir / "_SUCCESS").exists()
    return "".join(path.read_text() for path in sorted(report_dir.glob("part-*")))


def to_tsv(rows):
    return "".join("\t".join(map(str, row)) + "\n" for row in rows)


@pytest.mark.parametrize("job", WELL_FORMED_EXPECTED_RESULTS)
def test_each_log_job_writes_its_report(run, logs, tmp_path, job):
    assert run(job, logs, tmp_path / "out") == 0
    assert read_report_text(tmp_path / "out") == to_tsv(
        WELL_FORMED_EXPECTED_RESULTS[job]
    )


@pytest.mark.parametrize(
    "command, expected",
    [
        ("hits_for_path_prefix --prefix /index", "hits\t4\n"),
        (
            "hits_for_client --clients 192.0.2.2 192.0.2.1 nobody",
            "192.0.2.1\t3\n192.0.2.2\t1\n",
        ),
        ("hits_for_status --status 500", ""),
        ("bytes_on_date --day 2022-01-17", "data\t9\n"),
        ("bytes_on_date_with_status --day 2020-12-19 --status 404", "data\t50\n"),
        ("top_clients_with_bytes -k 1", "96.32.128.5\t4\t1150\n"),
    ],
)
def test_applies_job_options(run, logs, tmp_path, command, expected):
    job, *options = command.split()
    assert run(job, logs, tmp_path / "out", *options) == 0
    assert read_report_text(tmp_path / "out") == expected


@pytest.mark.parametrize(
    "command",
    [
        "",
        "most_hit_path in",
        "char_ngram_counts in out",
        "char_ngram_counts in out 0",
        "char_ngram_counts in out 1.5",
    ],
)
def test_invalid_arguments_print_usage(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(command.split())
    assert exc_info.value.code == 2 and "usage: logtally" in capsys.readouterr().err


def test_failures_return_exit_code_one(run, logs, tmp_path, capsys):
    assert run("hits_by_method", tmp_path / "missing", tmp_path / "out") == 1
    assert (
        "does not exist" in capsys.readouterr().err and not (tmp_path / "out").exists()
    )
    assert run("hits_by_method", logs, logs) == 1
    assert (
        "already exists" in capsys.readouterr().err and len(list(logs.iterdir())) == 2
    )


def test_rerun_writes_only_missing_reports(run, logs, tmp_path, monkeypatch):
    output_dir = tmp_path / "out"
    write_report = combined.write_report

    def write_report_with_failure(df, report_dir):
        if report_dir.endswith("hits_by_method"):
            raise OSError("stopped")
        write_report(df, report_dir)

    with monkeypatch.context() as patch:
        patch.setattr(combined, "write_report", write_report_with_failure)
        assert run("all_reports_from_files", logs, output_dir) == 1
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in output_dir.rglob("part-*")
    }
    assert original_mtimes and not (output_dir / "hits_by_method").exists()
    for _ in range(2):
        assert run("all_reports_from_files", logs, output_dir) == 0
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )
    expected = {job: to_tsv(rows) for job, rows in WELL_FORMED_EXPECTED_RESULTS.items()}
    assert {
        path.name: read_report_text(path) for path in output_dir.iterdir()
    } == expected


def test_query_with_no_results_writes_empty_report(run, logs, tmp_path):
    assert run("all_reports_from_files", logs / "*.gz", tmp_path / "out") == 0
    assert read_report_text(tmp_path / "out" / "hits_for_client") == ""


def test_sampled_log_is_valid_job_input(run, logs, tmp_path):
    assert run("sample_log_by_client", logs, tmp_path / "sample", "--fraction", 1) == 0
    assert run("hits_by_method", tmp_path / "sample", tmp_path / "out") == 0
    assert read_report_text(tmp_path / "out") == to_tsv(
        WELL_FORMED_EXPECTED_RESULTS["hits_by_method"]
    )
    assert run("sample_log_by_client", logs, tmp_path / "other", "--fraction", 2) == 1


def test_quarantines_malformed_lines_from_files(run, logs, tmp_path):
    (logs / "c.log").write_text("no log line")
    assert run("quarantine_bad_lines", logs, tmp_path / "out") == 0
    assert pq.read_table(tmp_path / "out" / "state=clean").num_rows == len(
        WELL_FORMED_LINES
    )
    quarantined = pq.read_table(
        tmp_path / "out" / "state=quarantine", columns=["reason", "line"]
    )
    assert collect_sorted(quarantined) == [("bad_time", "no log line")]


def test_streaming_job_processes_each_file_once(spark, run, logs, tmp_path):
    assert run("watch_daily_bytes", logs, tmp_path / "store") == 0
    (logs / "c.log").write_text(WELL_FORMED_LINES[0])
    assert run("watch_daily_bytes", logs, tmp_path / "store") == 0
    assert collect_sorted(
        Store(spark, str(tmp_path / "store")).read(DAILY_STATUS).groupBy().sum("hits")
    ) == [(11,)]


def test_named_query_writes_result_and_cleans_up_scratch_files(
    spark, run, small_dir, tmp_path
):
    shared_dir = Path(get_shared_folder(spark))
    paths_before = set(shared_dir.rglob("*"))
    assert run("query", small_dir, tmp_path / "out", "client_totals") == 0
    assert max(pq.read_table(tmp_path / "out")["running_share"].to_pylist()) == 1
    assert set(shared_dir.rglob("*")) == paths_before


def test_runs_as_python_module(tmp_path):
    (tmp_path / "text").write_text("banana\n")
    command = [
        sys.executable,
        "-m",
        "logtally",
        "char_ngram_counts",
        tmp_path / "text",
        tmp_path / "out",
        "2",
    ]
    subprocess.run(
        command, cwd=Path(logtally.__file__).parents[1], check=True, timeout=300
    )
    assert read_report_text(tmp_path / "out") == "an\t2\nba\t1\nna\t2\n"


def test_exported_log_preserves_totals(run, logs, tmp_path, capsys):
    (tmp_path / "secret").write_text("made up for the test")
    assert (
        run("export_shareable_log", logs, tmp_path / "export", tmp_path / "secret") == 0
    )
    assert "malformed lines were withheld" in capsys.readouterr().out
    for source in (logs, tmp_path / "export"):
        assert run("hits_by_method", source, tmp_path / f"{source.name}-methods") == 0
    assert read_report_text(tmp_path / "logs-methods") == read_report_text(
        tmp_path / "export-methods"
    )
