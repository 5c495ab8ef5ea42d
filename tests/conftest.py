"""Shared fixtures: one local Spark session and the folder of test tables.

The tables folder (holding sf0.001, sf0.01, sf0.1 and odd) comes from ``TEST_DATA_DIR``.
Checkpoints and job outputs go to a fresh scratch folder for the test run.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from basketry.session import build_session


def tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the sf0.001, sf0.01, sf0.1 and odd tables")
    return root


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[4]",
        "basketry-tests",
        **{
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.basketry.workDir": f"{scratch}/work",
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return tables_root()


def pairs_df(spark, rows):
    """(tid, item) DataFrame of text pairs."""
    return spark.createDataFrame(rows, "tid string, item string")
