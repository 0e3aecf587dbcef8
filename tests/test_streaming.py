"""Tests that streaming jobs resume after any interruption without losing or duplicating lines."""

import bz2
import os
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from logtally.plans.reports.questions import most_active_client, default_report_specs
from logtally.sources.access_log import parse_log
from logtally.sources.backfill import stream_table
from logtally.sources.store import Load, Store
from logtally.sources.tables import SCHEMAS
from logtally.sources.text_files import stream_lines
from logtally.streaming import alerts, ingest, reports, sessions, sink, totals
from tests.helpers import collect_sorted
from tests.invented import arrow_table, line, make_log_rows

MIDNIGHT_OFFSET_SECONDS = 16 * 3_600


class FileStreamHarness:
    """Write files to a source directory and restart a streaming job to process them."""

    def __init__(self, spark, base_dir, job, table="access_log"):
        self.spark = spark
        self.folder = base_dir
        self.job = job
        self.table = table
        (base_dir / "in").mkdir()

    @property
    def store(self):
        return Store(self.spark, str(self.folder / "store"), "day")

    def deliver(self, batch):
        pq.write_table(
            batch, self.folder / "in" / f"{len(os.listdir(self.folder / 'in'))}.parquet"
        )

    def run(self):
        stream_df = self.spark.readStream.schema(SCHEMAS[self.table]).parquet(
            str(self.folder / "in")
        )
        self.job(
            parse_log(stream_df) if self.table == "access_log" else stream_df,
            self.store,
        ).awaitTermination()

    def take(self, *lines):
        self.deliver(arrow_table(make_log_rows(lines), SCHEMAS["access_log"]))
        self.run()

    def forget_batch(self, batch_id):
        """Delete a batch's checkpoint commit to simulate a crash after the store commits but before Spark does."""
        for path in (self.folder / "store" / "_checkpoints").glob(
            f"*/commits/*{batch_id}*"
        ):
            path.unlink()


def make_table_reader(table):
    return lambda store: store.read(table).drop(table.partition_by or "")


JOBS = {
    "stream_log_ingest": (ingest.ingest_lines, make_table_reader(ingest.LINES)),
    "stream_hourly_status": (
        totals.total_hourly_status,
        make_table_reader(totals.HOURLY_STATUS),
    ),
    "stream_client_sessions": (
        sessions.keep_sessions_current,
        sessions.current_sessions,
    ),
    "stream_not_found_alerts": (
        alerts.alert_on_scans,
        make_table_reader(alerts.ALERTS),
    ),
    "stream_ngram_counts": (
        totals.count_ngrams,
        make_table_reader(totals.ngram_table(2)),
    ),
    "stream_running_reports": (
        lambda log_df, store: reports.keep_answers_current(
            log_df, store, default_report_specs()
        ),
        lambda store: reports.read_current_results(store, default_report_specs()),
    ),
}


def test_existing_store_rejects_batches_from_new_checkpoint(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, ingest.ingest_lines)
    with harness.store.loading(Load(ingest.LINES.name, 7)):
        pass
    with pytest.raises(StreamingQueryException, match="store expects 8"):
        harness.take(line())


def test_late_line_merges_sessions_across_midnight(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, sessions.keep_sessions_current)
    harness.take(
        line(at=MIDNIGHT_OFFSET_SECONDS - 1_700),
        line(at=MIDNIGHT_OFFSET_SECONDS + 1_900),
        line(at=MIDNIGHT_OFFSET_SECONDS + 5 * 86_400),
    )
    before_df = sessions.current_sessions(harness.store)
    harness.take(line(at=MIDNIGHT_OFFSET_SECONDS + 100))
    after_df = sessions.current_sessions(harness.store)
    assert collect_sorted(before_df.select("hits")) == [(1,), (1,), (1,)]
    assert collect_sorted(after_df.select("hits")) == [(1,), (3,)]
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())


def test_late_line_writes_changes_only_for_affected_session(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, sessions.keep_sessions_current)
    harness.take(
        *(line(f"client{n}", at=offset) for n in range(200) for offset in (0, 9_000))
    )
    before_df = harness.store.read_unsettled(sessions.SESSIONS)
    harness.take(line("client7", at=60))
    new_files = set(harness.store.read_unsettled(sessions.SESSIONS).inputFiles()) - set(
        before_df.inputFiles()
    )
    changes_df = spark.read.parquet(*new_files).select("client_ip", "hits", "change")
    assert collect_sorted(changes_df) == [("client7", 1, -1), ("client7", 2, 1)]


def test_sink_compacts_micro_batch_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sink, "FOLDERS_PER_MERGE", 2)
    harness = FileStreamHarness(spark, tmp_path, sessions.keep_sessions_current)
    harness.take(line())
    harness.take(line(at=60))
    stored_df = harness.store.read_unsettled(sessions.SESSIONS)
    assert (
        collect_sorted(stored_df.select("hits", "change")) == [(2, 1)]
        and len(stored_df.inputFiles()) == 1
    )


def test_alert_is_created_at_threshold_and_then_updated(spark, tmp_path):
    harness = FileStreamHarness(
        spark, tmp_path, partial(alerts.alert_on_scans, min_resources=3)
    )

    def ingest_and_collect_alerts(*paths):
        harness.take(*(line(path=path, status=404) for path in paths))
        return collect_sorted(
            harness.store.read(alerts.ALERTS).select(
                "window_start", "resource_count", "hits"
            )
        )

    window_starts = datetime(2020, 12, 19, 7, 55), datetime(2020, 12, 19, 8)
    assert ingest_and_collect_alerts("/a", "/b", "/b?again") == []
    assert ingest_and_collect_alerts("/c") == [(start, 3, 4) for start in window_starts]
    assert ingest_and_collect_alerts("/a", "/d") == [
        (start, 4, 6) for start in window_starts
    ]


def test_most_active_client_is_replaced_when_ranking_changes(spark, tmp_path):
    report_specs = [most_active_client()]
    harness = FileStreamHarness(
        spark, tmp_path, partial(reports.keep_answers_current, questions=report_specs)
    )
    for clients, top_client, hits in [("aab", "a", 2), ("bb", "b", 3), ("a", "a", 3)]:
        harness.take(*map(line, clients))
        assert collect_sorted(
            reports.read_current_results(harness.store, report_specs)
        ) == [("most_active_client", top_client, hits, None)]


def test_late_lines_are_quarantined_unmodified(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, totals.total_hourly_status)
    harness.take(line(at=-3_600), line(at=-3_601))
    assert collect_sorted(harness.store.read(totals.LATE_LINES).select("line")) == [
        (line(at=-3_601),)
    ]


def test_file_stream_ingests_old_files_and_fails_on_truncated_files(spark, tmp_path):
    def run_and_collect_hits():
        store = Store(spark, str(tmp_path / "store"))
        totals.stream_daily_status_totals(
            parse_log(stream_lines(spark, str(input_dir))), store
        ).awaitTermination()
        return collect_sorted(store.read(totals.DAILY_STATUS).select("hits"))

    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "new.log").write_text(line())
    assert run_and_collect_hits() == [(1,)]
    (input_dir / "old.log.bz2").write_bytes(bz2.compress(line().encode()))
    os.utime(input_dir / "old.log.bz2", (1e9, 1e9))
    assert run_and_collect_hits() == [(2,)]
    (input_dir / "cut.log.bz2").write_bytes(bz2.compress(line().encode())[:-2])
    with pytest.raises(StreamingQueryException, match="cut off"):
        run_and_collect_hits()


def test_stream_table_produces_multiple_micro_batches(spark, small_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    totals.count_ngrams(
        stream_table(spark, small_dir, "text_lines"), store
    ).awaitTermination()
    assert store.next_load(totals.ngram_table(2).name).number >= 3
