"""Shared test setup: one local Spark session and the sample-data folders.

The folder holding the sample scales (sf0.001, sf0.01, sf0.1) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from changelens.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sample scales")
    return root


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="changelens-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="changelens-tests-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = scale_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd sample folder")
    return path


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="changelens-test-")
