"""Retiring, salvaging and sharing logs. The lines, the secrets and the damage are made up for the test."""

import bz2
import gzip
import hmac
import random
import zlib
from collections import Counter
from datetime import date

import pytest

from logtally.catalog import QUERIES
from logtally.plans.ingest import retention, sharing
from logtally.plans.ingest.queries import RETENTION_CUTOFF
from logtally.sources.access_log import parse_log
from logtally.sources.store import Load, Store
from logtally.sources.text_files import read_lines
from tests.brute_force import parsed_rows
from tests.helpers import assert_same_rows, collect_sorted, stopped_before_commit
from tests.invented import START, line, make_parsed_log, write_tables

DAY = date(2020, 12, 19)
NEXT_DAY = date(2020, 12, 20)


def test_retained_and_expired_totals_reconcile_with_source_log(spark, small_dir):
    line_counts, byte_totals = Counter(), Counter()
    for row in parsed_rows(small_dir):
        line_counts[row.log_date, row.status] += 1
        byte_totals[row.log_date, row.status] += row.bytes or 0
    retention_counts = {
        key: (0, n) if key[0] and key[0] < RETENTION_CUTOFF else (n, 0)
        for key, n in line_counts.items()
    }
    assert_same_rows(
        QUERIES["retire_old_log_lines"](spark, small_dir),
        [(*k, *retention_counts[k], byte_totals[k]) for k in line_counts],
    )


def test_retention_rollup_is_atomic_idempotent_and_frees_storage(spark, tmp_path):
    store = Store(spark, str(tmp_path), retention_seconds=0)
    retention.add_lines(
        store,
        Load("first"),
        make_parsed_log(spark, [line(), line(at=86_400), "undated"]),
    )
    with stopped_before_commit():
        retention.roll_up_expired_lines(store, NEXT_DAY)
    assert collect_sorted(retention.daily_totals(store))[1] == (DAY, "200", 1, 0, 10)
    orphaned_folders = store.unused_folders(retention.RETAINED_LINES)
    retention.roll_up_expired_lines(store, NEXT_DAY)
    retention.add_lines(store, Load("late"), make_parsed_log(spark, [line(size=5)]))
    for _ in range(2):
        retention.roll_up_expired_lines(store, NEXT_DAY)
    expected = [
        (None, None, 1, 0, 0),
        (DAY, "200", 0, 2, 15),
        (NEXT_DAY, "200", 1, 0, 10),
    ]
    assert (
        collect_sorted(retention.daily_totals(store)) == expected
        and store.unused_folders(retention.RETAINED_LINES) == orphaned_folders
    )


def test_recovers_only_uncorrupted_complete_lines(spark, tmp_path):
    valid_gzip = gzip.compress(b"\xef\xbb\xbfa\r\n\nb\rhalf")
    compressor = zlib.compressobj(wbits=31)
    truncated_gzip = compressor.compress(b" more\nlost") + compressor.flush(
        zlib.Z_SYNC_FLUSH
    )
    bad_checksum_gzip = gzip.compress(b" more\n")[:-8] + bytes(8)
    numbers = [f"{n:09}" for n in random.Random(0).sample(range(10**9), 15_000)]
    two_block_bz2 = bz2.compress("\n".join(numbers).encode(), 1)
    files = [
        ("a.gz", valid_gzip),
        ("a.log", b"x"),
        (".a.gz", valid_gzip + truncated_gzip),
        ("a.gz", valid_gzip + bad_checksum_gzip + valid_gzip),
    ]
    files += [("a.bz2", b"junk"), ("empty.gz", b""), ("a.bz2", two_block_bz2[:-100])]
    data_dir = write_tables(
        tmp_path,
        log_files=[(n, name, START, data) for n, (name, data) in enumerate(files)],
    )
    actual = collect_sorted(QUERIES["salvage_damaged_archives"](spark, data_dir))
    expected_by_file = {2: ["a", "", "b", "half more"], 3: ["a", "", "b"]}
    assert actual[:8] == [
        (file_id, *entry)
        for file_id, lines in expected_by_file.items()
        for entry in enumerate(lines, 1)
    ] + [(4, 0, None)]
    assert (
        9_900 < len(actual[8:]) < 10_000
        and [text for *_, text in actual[8:]] == numbers[: len(actual) - 8]
    )


def test_export_preserves_traffic_and_redacts_pii(spark, tmp_path):
    pii_line = line(
        "10.1.2.3",
        path="/a?token=1",
        user="ann",
        referrer="https://x.example/",
        size="-",
    )
    log_df = make_parsed_log(
        spark, [pii_line, line("10.1.2.4"), "junk", line(status=999)]
    )
    export_dir = str(tmp_path / "export")
    exported_df, excluded_count = sharing.export_log(log_df, export_dir, b"secret")
    first_ip_hash, second_ip_hash = (
        hmac.new(b"secret", address, "sha256").hexdigest()[:32]
        for address in (b"10.1.2.3", b"10.1.2.4")
    )
    assert excluded_count == 2 and collect_sorted(exported_df)[0] == (
        1,
        first_ip_hash,
        '- - [19/Dec/2020:08:00:00 +0000] "GET /a" 200 -',
    )
    reloaded_df = parse_log(read_lines(spark, export_dir)).select(
        "client_ip", "log_date", "path", "bytes", "agent"
    )
    assert_same_rows(
        reloaded_df,
        [(first_ip_hash, DAY, "/a", None, None), (second_ip_hash, DAY, "/", 10, None)],
    )
    with pytest.raises(FileExistsError):
        sharing.export_log(log_df, export_dir, b"another secret")
