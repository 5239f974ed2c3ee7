"""Shared fixtures: one local Spark session and the stored test tables at the smallest useful scales.

The folder that holds the sf0.001, sf0.01 and sf0.1 table sets is given by the TEST_DATA_DIR variable.
"""

from __future__ import annotations

import os

import pytest

from helioframe.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="helioframe-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
