"""Tests for staging intermediate results in the session's configured scratch directory."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from logtally.sources import scratch
from logtally.sources.scratch import (
    scratch_path,
    get_shared_folder,
    stage,
    temporary_scratch,
)


def make_session_without_shared_dir(master):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_stage_writes_to_shared_directory(spark):
    staged_df = stage(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in staged_df.inputFiles()
    )
    assert stage(staged_df) is staged_df


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_directory(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_session_without_shared_dir(master), "stage")


def test_local_mode_defaults_to_local_directory():
    assert get_shared_folder(make_session_without_shared_dir("local[4]")).startswith(
        "file:"
    )


def test_temporary_scratch_removes_only_its_own_directory(spark):
    existing_df = stage(spark.range(3))
    paths_before = set(Path(get_shared_folder(spark)).rglob("*"))
    with temporary_scratch(spark):
        assert stage(spark.range(5)).count() == 5
    assert set(Path(get_shared_folder(spark)).rglob("*")) == paths_before
    assert existing_df.count() == 3


def test_temporary_scratch_preserves_tables_staged_by_other_threads(spark):
    with temporary_scratch(spark), ThreadPoolExecutor() as pool:
        other_thread_df = pool.submit(stage, spark.range(3)).result()
    assert other_thread_df.count() == 3


@pytest.mark.parametrize("seconds", [5, 0])
def test_staged_size_is_computed_even_if_observation_times_out(
    spark, monkeypatch, seconds
):
    monkeypatch.setattr(scratch, "_OBSERVATION_SECONDS", seconds)
    staged_df = scratch.stage(
        spark.range(10).selectExpr("id", "'four' AS text", "array(id, id) AS pair")
    )
    assert scratch.staged_size(staged_df) == (10, 10 * (8 + 8 + 12 + 24))
