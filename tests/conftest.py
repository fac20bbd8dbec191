"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from coinmill.runtime import build_session
from tests.rough_data import generate_dirty_tables
from tests.support import LARGE_DATA_SETTINGS, SESSION_SETTINGS, settings, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("coinmill-tests", SESSION_SETTINGS)
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force the large-data code paths: split hot keys and disable broadcast joins for lookups."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("rough"), **generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "rough_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
