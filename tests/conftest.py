import os

import pytest

from skyledger.session import build_session
from tests.tables import write_edge_case_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a non-UTC session that simulates large tables by disabling auto-broadcast and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(params=["spark", "large_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    return write_edge_case_copy(
        small_dir, tmp_path_factory.mktemp("awkward"), missing_number=None
    )


@pytest.fixture(scope="session")
def awkward_nan_dir(small_dir, tmp_path_factory):
    """Write the same edge-case tables as ``awkward_dir``, using NaN instead of null for missing doubles."""
    return write_edge_case_copy(
        small_dir, tmp_path_factory.mktemp("awkward_nan"), missing_number=float("nan")
    )
