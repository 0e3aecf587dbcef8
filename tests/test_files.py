"""Reading text files and uploads, and writing reports. The damaged files are made up for the test."""

import bz2
import gzip
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from py4j.protocol import Py4JError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import assert_true, col

from logtally.catalog import QUERIES, load_query_sql
from logtally.plans.ingest.audit import audit_uploads
from logtally.sources import file_tasks, reports
from logtally.sources.text_files import read_lines
from logtally.sources.uploads import export_uploads, unpack_uploads
from tests import invented
from tests.brute_force import file_lines, parsed_rows, read_table_rows
from tests.helpers import assert_same_rows, collect_sorted, run_sql, settings

JOB_ERRORS = (PySparkException, Py4JError)
BOM = "\N{BYTE ORDER MARK}"


def read_sorted_lines(spark, path):
    return sorted(row.line for row in read_lines(spark, str(path)).collect())


@pytest.mark.parametrize(
    "name, pack", [("a.log", bytes), ("a.gz", gzip.compress), ("a.bz2", bz2.compress)]
)
def test_handles_line_endings_bom_and_invalid_utf8(spark, tmp_path, name, pack):
    (tmp_path / name).write_bytes(
        pack(b"\xef\xbb\xbfa\r") + pack(b"\nb\rc\n\nd\xff\n e ")
    )
    assert read_sorted_lines(spark, tmp_path / name) == [
        "",
        " e ",
        "a",
        "b",
        "c",
        "d\N{REPLACEMENT CHARACTER}",
    ]


def test_directories_and_globs_skip_hidden_and_empty_files(spark, tmp_path):
    (tmp_path / "old logs").mkdir()
    files = {
        "b.gz": gzip.compress(b"b"),
        "old logs/c.bz2": bz2.compress(b"c"),
        "z.gz": b"",
        "z.bz2": b"",
    }
    for name, content in {
        **files,
        "_x": b"x",
        ".y": b"y",
        "_k=v": b"k",
        ".cut.bz2": b"BZh",
    }.items():
        (tmp_path / name).write_bytes(content)
    assert read_sorted_lines(spark, tmp_path) == ["b", "c"]
    assert read_sorted_lines(spark, tmp_path / "*.gz") == ["b"]


def test_reads_archives_with_names_requiring_uri_escaping(spark, tmp_path):
    names = ["a b.bz2", "100%25 é+#.bz2"]
    for name in names:
        (tmp_path / name).write_bytes(bz2.compress(name.encode()))
    (tmp_path / "empty.bz2").touch()
    assert sorted(
        row.line for row in read_lines(spark, str(tmp_path)).collect()
    ) == sorted(names)


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(spark, str(tmp_path / "nothing*"))


@pytest.mark.parametrize(
    "name, pack", [("a.gz", gzip.compress), ("a.bz2", bz2.compress)]
)
@pytest.mark.parametrize("keep", [3, 30, -9, -1])
def test_truncated_archive_raises(spark, tmp_path, name, pack, keep):
    (tmp_path / name).write_bytes(pack("\n".join(map(str, range(500))).encode())[:keep])
    with pytest.raises(JOB_ERRORS):
        read_sorted_lines(spark, tmp_path)


def test_text_blocks_end_on_line_boundaries(monkeypatch):
    monkeypatch.setattr(file_tasks, "BLOCK_CHARACTERS", 2)
    monkeypatch.setattr(file_tasks, "_CHUNK_BYTES", 2)
    content = f"{BOM}{BOM}abcdef\r\n\r\rx\N{LINE SEPARATOR}y\nz".encode()
    blocks = list(file_tasks.iter_text_blocks("a", content))
    assert len(blocks) > 2 and [
        line for block in blocks for line in block[:-1].split("\n")
    ] == file_lines("a", content)


def test_large_upload_preserves_line_numbers(spark):
    content = gzip.compress("\n".join(map(str, range(1, 400_001))).encode())
    lines_df = unpack_uploads(
        invented.make_df(spark, [(1, "a.gz", invented.START, content)], "log_files")
    )
    assert (
        lines_df.filter(col("line").cast("bigint") == col("line_number")).count()
        == 400_000
    )


def test_export_prevents_path_traversal(spark, tmp_path):
    uploads_df = invented.make_df(
        spark, [(1, "a/../../../b.log", invented.START, b"x")], "log_files"
    )
    assert export_uploads(uploads_df, str(tmp_path / "out")) == 1
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["1.log"]
    with pytest.raises(FileExistsError):
        export_uploads(uploads_df, str(tmp_path / "out"))


def test_export_task_is_idempotent_on_retry(tmp_path):
    batch = pa.record_batch(
        {"path": [f"file:{tmp_path}/a b/1.log.gz"], "content": [b"as it is"]}
    )
    for _ in range(2):
        list(file_tasks.write_files([batch]))
    assert [
        (path.name, path.read_bytes()) for path in (tmp_path / "a b").iterdir()
    ] == [("1.log.gz", b"as it is")]


def test_report_preserves_keys_and_order_across_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reports, "LINES_PER_FILE", 2)
    keys = [
        "",
        "\t",
        " a",
        '"q"',
        "\\",
        "a ",
        "a\N{LINE SEPARATOR}",
        f"{BOM}a",
        f"{BOM}b",
        "！",
        "😀",
    ]
    df = invented.make_df(spark, [(k, 1) for k in reversed(keys)], "k string, n int")
    report_dir = str(tmp_path / "report")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        reports.write_report(df.orderBy("k"), report_dir)
    written = b"".join(
        path.read_bytes() for path in sorted(Path(report_dir).glob("part-*"))
    )
    assert written.decode() == "".join(f"{key}\t1\n" for key in keys)
    assert collect_sorted(reports.read_report(spark, report_dir)) == [
        (n, f"{key}\t1") for n, key in enumerate(keys, 1)
    ]


def test_report_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "keep").write_text("mine")
    with pytest.raises(FileExistsError):
        reports.write_report(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["keep"]


def test_failed_write_leaves_no_partial_report(spark, tmp_path):
    report_dir = tmp_path / "report"
    with pytest.raises(JOB_ERRORS):
        reports.write_report(
            spark.range(100).select(assert_true(col("id") < 99).alias("x")),
            str(report_dir),
        )
    assert not report_dir.exists()
    with pytest.raises(FileNotFoundError):
        reports.read_report(spark, str(report_dir))


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def uploads_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def uploads(uploads_dir, tmp_path_factory):
    """Return the uploads, each with its decoded ``lines`` and parsed ``rows``."""
    files = read_table_rows(uploads_dir, "log_files")
    for file in files:
        file.lines, file.is_hidden = (
            file_lines(file.file_name, file.content),
            file.file_name[0] in "_.",
        )
    log_rows = [
        (file.file_id, None, invented.START, line)
        for file in files
        for line in file.lines or []
    ]
    rows = parsed_rows(
        invented.write_tables(tmp_path_factory.mktemp("uploads"), access_log=log_rows)
    )
    for file in files:
        file.rows = [row for row in rows if row.line_id == file.file_id]
    return files


def visible_rows(uploads):
    return [row for file in uploads if not file.is_hidden for row in file.rows]


def test_reads_lines_from_all_visible_uploads(spark, uploads_dir, uploads):
    assert_same_rows(
        QUERIES["read_log_files"](spark, uploads_dir),
        [(row.line,) for row in visible_rows(uploads)],
    )


def test_reports_from_uploads_match_reference_sql(
    spark, uploads_dir, uploads, tmp_path
):
    reference_dir = invented.write_tables(
        tmp_path,
        access_log=invented.make_log_rows(row.line for row in visible_rows(uploads)),
    )
    expected = run_sql(reference_dir, load_query_sql("stream_running_reports"))
    assert_same_rows(
        QUERIES["all_reports_from_files"](spark, uploads_dir), collect_sorted(expected)
    )


def test_daily_totals_of_streamed_uploads(spark, uploads_dir, uploads):
    hits, total_bytes = Counter(), Counter()
    for row in visible_rows(uploads):
        hits[row.log_date, row.status] += 1
        total_bytes[row.log_date, row.status] += row.bytes or 0
    expected = [(*key, hits[key], total_bytes[key]) for key in hits if None not in key]
    assert_same_rows(
        QUERIES["stream_daily_bytes_from_files"](spark, uploads_dir), expected
    )


def test_reload_uses_latest_upload_per_file_name(spark, uploads_dir, uploads):
    sorted_uploads = sorted(uploads, key=lambda file: (file.delivered_at, file.file_id))
    latest_by_name = {
        file.file_name: file for file in sorted_uploads if not file.is_hidden
    }
    expected = [
        (name, f.file_id, len(f.lines), sum(row.bytes or 0 for row in f.rows))
        for name, f in latest_by_name.items()
    ]
    assert_same_rows(QUERIES["reload_replaced_files"](spark, uploads_dir), expected)


def test_audit(spark, uploads_dir, uploads):
    def build_expected_row(file):
        if file.lines is None:
            return file.file_id, file.is_hidden, True, None, None, None, None
        days = sorted(row.log_date for row in file.rows if row.log_date) or [None]
        original_id = min(
            other.file_id for other in uploads if other.lines == file.lines
        )
        duplicate_of = (
            original_id if file.lines and original_id != file.file_id else None
        )
        return (
            file.file_id,
            file.is_hidden,
            False,
            len(file.lines),
            days[0],
            days[-1],
            duplicate_of,
        )

    assert_same_rows(
        QUERIES["audit_log_files"](spark, uploads_dir), map(build_expected_row, uploads)
    )


def test_audit_detects_each_corruption_type(spark):
    valid_gzip = gzip.compress(b"line\n" * 1_000_000)
    contents = {
        "late.gz": valid_gzip[:-1],
        "sum.gz": valid_gzip[:-8] + bytes(8),
        "bits.gz": valid_gzip[:10] + b"\xff" * 50,
    }
    contents |= {"text.gz": b"plain", "text.bz2": b"plain"}
    rows = [
        (n, name, invented.START, content)
        for n, (name, content) in enumerate(contents.items())
    ]
    audit_df = audit_uploads(invented.make_df(spark, rows, "log_files"))
    assert collect_sorted(audit_df) == [
        (n, False, True, None, None, None, None) for n in range(len(rows))
    ]


def flip_byte(content, offset):
    return content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset:][1:]


def make_corrupt_archives():
    """Yield (name, content) for archives built from two 1,000-line members, with one defect per archive."""
    text = "".join(f"line {n}\n" for n in range(1_000)).encode()
    for extension, compress, magic_offset, checksum_offset in [
        ("bz2", bz2.compress, 5, -3),
        ("gz", gzip.compress, 0, -6),
    ]:
        member = compress(text)
        for section, offset in {
            "marker": magic_offset,
            "data": 200,
            "checksum": checksum_offset,
        }.items():
            yield f"first-{section}.{extension}", flip_byte(member, offset) + member
            yield f"later-{section}.{extension}", member + flip_byte(member, offset)
        yield f"cut-then-whole.{extension}", member[:8] + member
        yield f"padded.{extension}", member + member + bytes(8)


CORRUPT_ARCHIVES = dict(make_corrupt_archives())


@pytest.mark.parametrize("name", CORRUPT_ARCHIVES)
def test_reader_raises_on_corruption_in_any_member(spark, tmp_path, name):
    (tmp_path / name).write_bytes(CORRUPT_ARCHIVES[name])
    with pytest.raises(JOB_ERRORS):
        read_sorted_lines(spark, tmp_path)


def test_audit_and_reload_detect_same_corrupt_files(spark, tmp_path):
    def make_valid_archive(name):
        return (gzip if name.endswith(".gz") else bz2).compress(b"one line")

    older_rows = [
        (n, name, invented.START, make_valid_archive(name))
        for n, name in enumerate(CORRUPT_ARCHIVES)
    ]
    newer_rows = [
        (100 + n, name, invented.START + timedelta(days=1), CORRUPT_ARCHIVES[name])
        for n, name in enumerate(CORRUPT_ARCHIVES)
    ]
    data_dir = invented.write_tables(tmp_path, log_files=older_rows + newer_rows)
    audit_df = QUERIES["audit_log_files"](spark, data_dir).select(
        "file_id", "is_damaged"
    )
    assert_same_rows(
        audit_df, [(file_id, file_id >= 100) for file_id, *_ in older_rows + newer_rows]
    )
    assert_same_rows(
        QUERIES["reload_replaced_files"](spark, data_dir),
        [(name, n, 1, 0) for n, name, *_ in older_rows],
    )


@pytest.mark.parametrize(
    "name",
    ["read_log_files", "all_reports_from_files", "stream_daily_bytes_from_files"],
)
def test_upload_jobs_raise_on_corrupt_second_member(spark, tmp_path, name):
    data_dir = invented.write_tables(
        tmp_path,
        log_files=[(1, "a.bz2", invented.START, CORRUPT_ARCHIVES["later-marker.bz2"])],
    )
    with pytest.raises(JOB_ERRORS, match="is damaged"):
        QUERIES[name](spark, data_dir).collect()
