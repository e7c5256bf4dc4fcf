"""Shared fixtures: one local Spark session and the input folders named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from fareline.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="fareline-test-warehouse-")
    session = build_session("local[8]", "fareline-tests", 8, extra={
        "spark.sql.warehouse.dir": warehouse,
        "spark.driver.memory": "8g",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
