"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from loomkit.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="loomkit-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loomkit-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder that holds sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="loomkit-test-")


def lines_df(spark, rows, file_path="f/a.txt"):
    """A line table from a list of lines (or (file_path, line) pairs)."""
    out = []
    for i, r in enumerate(rows, start=1):
        path, line = (r if isinstance(r, tuple) else (file_path, r))
        out.append((path, i, line))
    return spark.createDataFrame(out, "file_path string, line_no bigint, line string")
