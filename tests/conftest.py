import os
from pathlib import Path

import pytest

from holdfast.session import build_session
from holdfast.sources.lakehouse import Lakehouse
from tests.odd_rows import write_edge_case_snapshot
from tests.support import write_snapshot


def pytest_addoption(parser):
    parser.addoption(
        "--snapshot",
        help="compare with SQL on this folder of TEST_DATA_DIR, such as sf0.01",
    )
    parser.addoption("--seed", type=int, default=0, help="draw other odd rows")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshot(request, data_dir, tmp_path_factory):
    """Return the path of the smallest dataset with edge-case rows added, unless ``--snapshot`` names another folder."""
    snapshot_name = request.config.getoption("--snapshot")
    if snapshot_name:
        return str(data_dir / snapshot_name)
    return write_edge_case_snapshot(
        tmp_path_factory.mktemp("odd"),
        data_dir / "sf0.001",
        request.config.getoption("--seed"),
    )


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
