"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from logtally.session import build_session
from tests import invented


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session whose time zone has DST and a half-hour offset, since no result may depend on the zone."""
    session = build_session(
        "logtally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Provide edge-case tables with malformed lines, ties, nulls, duplicates and hot keys."""
    return invented.write_tables(
        tmp_path_factory.mktemp("awkward"), **invented.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return invented.write_tables(tmp_path_factory.mktemp("empty"))
