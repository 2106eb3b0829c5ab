"""Shared fixtures for the local Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from shelfcast.session import build_session
from tests.awkward_chain import EdgeCaseDataGenerator
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with DST and a large UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_chain() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_chain() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_chain(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_chain(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def chain(spark, tmp_path_factory):
    """Return a factory that writes lists of rows, keyed by table name, to a new data directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("chain"), **tables)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
