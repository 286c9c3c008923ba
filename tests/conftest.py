"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample tables."""

from __future__ import annotations

import os
from functools import partial

import pytest

from tablecraft.operators.literals import small_table
from tablecraft.session import build_session
from tests.hostile import write_corrupted_copy
from tests.support import session_settings, get_forced_split_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def hostile_dir(sample_dir, tmp_path_factory):
    return write_corrupted_copy(sample_dir, tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def many_slices(spark):
    """Force small tables through the code paths used for large tables."""
    with session_settings(spark, get_forced_split_settings(max_series_rows=5)):
        yield
