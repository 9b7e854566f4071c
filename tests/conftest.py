import os
from pathlib import Path

import pytest

from swipelake.folders import Folder
from swipelake.session import build_session
from swipelake.sources.tables import TABLES
from tests.awkward import write_edge_case_tables
from tests.samples import (
    LARGE_INPUT_CONF,
    MEDIUM_INPUT_CONF,
    Topic,
    configured,
    append_to_table,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        # Tests run the same plans repeatedly, so let them share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables, such as sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        append_to_table(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_tables(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def topic(tmp_path) -> Topic:
    return Topic(tmp_path / "data")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(
    params=[{}, MEDIUM_INPUT_CONF, LARGE_INPUT_CONF], ids=["small", "medium", "large"]
)
def at_any_size(spark, request):
    """Parametrize a test over the code paths for small, medium and large inputs."""
    with configured(spark, request.param):
        yield
