"""Tests for the corpus query CLI."""

import pyarrow.parquet as pq
import pytest

from logtally.llm import __main__ as command
from tests.llm.samples import read_records


def test_writes_result_and_refuses_to_overwrite(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command, "build_session", lambda name: spark)
    argv = ["secret_spans", small_dir, str(tmp_path / "secrets")]
    command.main(argv)
    assert pq.read_table(tmp_path / "secrets").num_rows == len(read_records(small_dir))
    with pytest.raises(FileExistsError):
        command.main(argv)
