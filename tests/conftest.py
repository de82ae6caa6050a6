from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import Warehouse
from tests.messy_shop import write_messy_shop
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # The tests run thousands of tiny jobs, where zeroing large memory pages would dominate the runtime.
        "spark.buffer.pageSize": "2m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory) -> str:
    return write_messy_shop(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
