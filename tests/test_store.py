"""Stored tables take each load once, wholly or not at all. The damaged uploads are made up for the test."""

import gzip
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from logtally.functions.measures import sums
from logtally.plans.ingest import client_days, day_table, file_lines
from logtally.plans.reports.questions import bytes_on_date
from logtally.plans.text import stored_counts
from logtally.sources.backfill import create_scratch_store, split_into_loads
from logtally.sources.store import FOLDERS_PER_MERGE, Load, Store, Table
from tests.helpers import (
    get_executed_plan,
    collect_sorted,
    settings,
    stopped_before_commit,
)
from tests.invented import START, make_df, line, make_parsed_log, make_log_rows

COUNTS_TABLE = Table("counts", "key string, n bigint, part int", partition_by="part")
DAY, ONE_DAY = date(2020, 12, 19), 86_400


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that reopens the same store to simulate a separate run."""
    return lambda: Store(spark, str(tmp_path / "a store"))


def add(store, load, rows):
    with store.loading(load) as writer:
        writer.merge(
            COUNTS_TABLE,
            make_df(store.spark, rows, COUNTS_TABLE.schema),
            ["key"],
            sums("n"),
        )


def test_merge_rewrites_only_affected_partitions(reopen):
    add(reopen(), Load("first"), [("a", 1, 1), ("b", 1, 2), (None, 1, None)])
    before_df = reopen().read(COUNTS_TABLE)
    add(reopen(), Load("second"), [("a", 2, 1), ("c", 5, 1), (None, 1, None)])
    after_df = reopen().read(COUNTS_TABLE)
    assert collect_sorted(after_df) == [
        (None, 2, None),
        ("a", 3, 1),
        ("b", 1, 2),
        ("c", 5, 1),
    ]
    assert [
        Path(file).parent.name
        for file in set(before_df.inputFiles()) & set(after_df.inputFiles())
    ] == ["part=2"]
    assert collect_sorted(before_df) == [(None, 1, None), ("a", 1, 1), ("b", 1, 2)]


def test_uncommitted_load_is_not_visible_to_readers(spark, reopen):
    reader = reopen()
    with reopen().loading(Load("first")) as writer:
        writer.append(COUNTS_TABLE, make_df(spark, [("a", 1, 1)], COUNTS_TABLE.schema))
        assert collect_sorted(reader.read(COUNTS_TABLE)) == [] and not reader.has(
            Load("first")
        )
    assert collect_sorted(reader.read(COUNTS_TABLE)) == [("a", 1, 1)] and reader.has(
        Load("first")
    )


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, reopen):
    for rows in ([("a", 1, 1), ("b", 1, 2)], [("c", 1, 1)]):
        with reopen().loading(reopen().next_load("feed")) as writer:
            writer.append(COUNTS_TABLE, make_df(spark, rows, COUNTS_TABLE.schema))
    assert reopen().unused_folders(COUNTS_TABLE) == []
    reopen().compact(COUNTS_TABLE)
    compacted_df = reopen().read(COUNTS_TABLE)
    unused = [Path(folder) for folder in reopen().unused_folders(COUNTS_TABLE)]
    assert (
        collect_sorted(compacted_df) == [("a", 1, 1), ("b", 1, 2), ("c", 1, 1)]
        and len(compacted_df.inputFiles()) == 2
    )
    assert [folder.name for folder in unused] == ["part=1", "part=1"]
    assert not any(
        f"{folder.parent.name}/part=1" in file
        for folder in unused
        for file in compacted_df.inputFiles()
    )


def test_rejects_duplicate_and_conflicting_loads(reopen):
    with pytest.raises(FileExistsError), reopen().loading(Load("slow")):
        add(reopen(), Load("quick"), [("a", 1, 1)])
    with pytest.raises(ValueError):
        add(reopen(), Load("quick"), [("a", 1, 1)])
    assert collect_sorted(reopen().read(COUNTS_TABLE)) == [("a", 1, 1)]


def test_reopened_store_finds_latest_commit_and_preserves_period(spark, tmp_path):
    store = Store(spark, str(tmp_path), period="month")
    for load_number in range(40):
        with store.loading(store.next_load("feed")):
            assert Store(spark, str(tmp_path)).next_load("feed") == Load(
                "feed", load_number
            )
    assert Store(spark, str(tmp_path), period="day").period == "month"


@pytest.mark.parametrize("spread", [0, 1, 1_000])
def test_split_into_loads_assigns_each_row_exactly_once(spark, spread):
    df = make_df(
        spark,
        [(n, START + timedelta(microseconds=n * spread)) for n in range(5)],
        "id int, at timestamp",
    )
    loads = split_into_loads(df, "at")
    assert len({load for load, _ in loads}) == 3
    assert [
        row[0] for _, batch_df in loads for row in collect_sorted(batch_df)
    ] == list(range(5))


def test_overwrite_day_leaves_other_days_unchanged(spark, reopen):
    def make_log_df(*lines):
        return make_df(spark, make_log_rows(lines), "access_log")

    log_df = make_log_df(
        line(size=1), line(size=2), line(at=ONE_DAY, size=4), "undated"
    )
    with stopped_before_commit():
        day_table.append_lines(reopen(), Load("all"), log_df)
    for _ in range(2):
        day_table.append_lines(reopen(), Load("all"), log_df)
    original_files = set(reopen().read(day_table.LOG).inputFiles())

    day_table.overwrite_day(
        reopen(), DAY, make_log_df(line(size=8), line(at=ONE_DAY, size=16))
    )
    assert collect_sorted(day_table.summarize_stored_days(reopen())) == [
        (None, 1, 1, 0),
        (DAY, 1, 1, 8),
        (date(2020, 12, 20), 1, 1, 4),
    ]
    day_df = day_table.read_day(reopen(), DAY)
    assert (
        set(day_df.inputFiles())
        == set(reopen().read(day_table.LOG).inputFiles()) - original_files
    )
    assert collect_sorted(bytes_on_date(DAY).answer(day_df)) == [("data", 8)]

    day_table.overwrite_day(reopen(), DAY, make_log_df())
    assert day_table.read_day(reopen(), DAY).isEmpty()


def test_duplicate_and_late_lines_are_counted_once_by_event_date(spark, reopen):
    log_df = make_parsed_log(
        spark, [line("a"), line("a"), line("a", at=ONE_DAY), line("a", size="-")]
    )
    client_days.upsert_client_totals(
        reopen(), Load("monday"), log_df.filter("line_id <= 2")
    )
    duplicate_and_late_df = log_df.filter("line_id >= 2").union(
        log_df.filter("line_id = 4")
    )
    with stopped_before_commit():
        client_days.upsert_client_totals(
            reopen(), Load("tuesday"), duplicate_and_late_df
        )
    assert collect_sorted(
        reopen().read(client_days.DAILY_CLIENT_TOTALS).drop("period")
    ) == [(DAY, "a", 2, 20)]
    for load_name in ("tuesday", "tuesday", "tuesday under another name"):
        client_days.upsert_client_totals(
            reopen(), Load(load_name), duplicate_and_late_df
        )
    totals_df = reopen().read(client_days.DAILY_CLIENT_TOTALS).drop("period")
    assert collect_sorted(totals_df) == [
        (DAY, "a", 3, 20),
        (date(2020, 12, 20), "a", 1, 10),
    ]


def test_ngram_upsert_skips_committed_load_without_reading_input(spark, reopen):
    next_day = DAY + timedelta(days=1)
    first_df = make_df(spark, [(1, None, next_day, "abab")], "text_lines")
    stored_counts.upsert_ngram_counts(reopen(), Load("first"), first_df)
    stored_counts.upsert_ngram_counts(
        reopen(), Load("second"), make_df(spark, [(2, None, DAY, "aba")], "text_lines")
    )
    stored_counts.upsert_ngram_counts(
        reopen(), Load("first"), first_df.filter(raise_error("read again").isNull())
    )
    assert collect_sorted(reopen().read(stored_counts.counts_table(3))) == [
        ("aba", 2, DAY, next_day),
        ("bab", 1, next_day, next_day),
    ]


def test_only_newer_readable_upload_supersedes_file(spark, reopen):
    def ingest(*uploads):
        rows = [
            (file_id, name, START + timedelta(days=day), content)
            for file_id, name, day, content in uploads
        ]
        file_lines.ingest_uploads(reopen(), make_df(spark, rows, "log_files"))

    def collect_current_lines():
        return collect_sorted(
            file_lines.read_current_lines(reopen()).select(
                "file_id", "line_number", "line"
            )
        )

    original = (5, "a.gz", 1, gzip.compress(b"one\ntwo"))
    unrelated = (6, "b", 1, b"other")
    older = (7, "a.gz", 0, gzip.compress(b"old"))
    truncated = (8, "a.gz", 9, gzip.compress(b"cut")[:-1])
    newer = (1, "a.gz", 2, gzip.compress(b"new"))
    ingest(original, unrelated)
    ingest(original, older, truncated, (9, "_b", 9, b"hidden"))
    with stopped_before_commit():
        ingest(newer)
    assert collect_current_lines() == [(5, 1, "one"), (5, 2, "two"), (6, 1, "other")]
    ingest(newer, unrelated)
    assert collect_current_lines() == [(1, 1, "new"), (6, 1, "other")]
    states = dict(
        collect_sorted(reopen().read(file_lines.UPLOADS).select("file_id", "state"))
    )
    assert states == {
        1: "current",
        5: "superseded",
        6: "current",
        7: "superseded",
        8: "set_aside",
    }
    assert reopen().read(file_lines.LINES).count() == 4
    file_lines.drop_superseded_lines(reopen())
    assert (
        collect_sorted(
            reopen().read(file_lines.LINES).select("file_id", "line_number", "line")
        )
        == collect_current_lines()
    )


def test_scratch_store_uses_default_period_unless_overridden(spark, reopen):
    assert (
        create_scratch_store(spark).period == reopen().period
        and create_scratch_store(spark, "day").period == "day"
    )


def test_compaction_bounds_file_count_and_deletes_only_own_folders(
    spark, reopen, tmp_path
):
    def append_and_compact(store, load_number):
        with store.loading(Load("feed", load_number)) as writer:
            writer.append(
                COUNTS_TABLE,
                make_df(spark, [("a", load_number, 1)], COUNTS_TABLE.schema),
            )
        store.compact(COUNTS_TABLE, FOLDERS_PER_MERGE)

    append_and_compact(reopen(), 0)
    store = Store(spark, str(tmp_path / "a store"), retention_seconds=0)
    for load_number in range(1, 50):
        append_and_compact(store, load_number)
    assert collect_sorted(reopen().read(COUNTS_TABLE)) == [
        ("a", load_number, 1) for load_number in range(50)
    ]
    assert len(store.read(COUNTS_TABLE).inputFiles()) == 6 + 2
    assert (
        max(
            path.stat().st_size
            for path in (tmp_path / "a store" / "_commits").iterdir()
        )
        < 1_000
    )
    assert [
        Path(folder).parent.name.partition("-")[0]
        for folder in store.unused_folders(COUNTS_TABLE)
    ] == ["write=v1"]


def test_existing_key_lookup_pushes_down_range_filters(spark, reopen):
    table = Table("seen", "id bigint, at timestamp, part int", "part")
    df = make_df(
        spark, [(n, START + timedelta(seconds=n), 1) for n in range(10)], table.schema
    )
    with reopen().loading(Load("first")) as writer:
        writer.append(table, df.filter("id < 8"))
    with reopen().unseen(table, df.filter("id >= 6"), "id", "at") as new_df:
        assert collect_sorted(new_df.select("id")) == [(8,), (9,)]
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            plan = get_executed_plan(new_df)
    assert "GreaterThanOrEqual(id,6)" in plan and "GreaterThanOrEqual(at," in plan
