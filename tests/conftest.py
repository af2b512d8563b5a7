import os
from pathlib import Path

import pytest

from wardbook.session import build_session
from wardbook.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    empty_warehouse = Warehouse(spark, tmp_path / "warehouse")
    empty_warehouse.create()
    return empty_warehouse


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)
