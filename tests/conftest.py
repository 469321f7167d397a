"""Shared pytest fixtures."""

import os
import uuid

import pytest

from feedworks import FileStore, Warehouse
from feedworks.runtime import create_session_builder
from tests.odd_extract import write_edge_case_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session with a deliberately non-UTC time zone, since no result may depend on it."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        create_session_builder("feedworks-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={base_dir}")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def extracts_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the extract sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def generated_dir(extracts_dir):
    """Path to the generated extract, which has about 10,000 feed rows."""
    return os.path.join(extracts_dir, "sf0.01")


@pytest.fixture(scope="session")
def damaged_dir(extracts_dir):
    """Path to the generated extract with nulls, duplicate rows and duplicate keys injected."""
    extract_dir = os.path.join(extracts_dir, "odd")
    if not os.path.isdir(extract_dir):
        pytest.skip(f"There is no extract at {extract_dir}.")
    return extract_dir


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Path to a small extract of edge-case values."""
    extract_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_extract(spark, extract_dir)
    return extract_dir


@pytest.fixture(scope="session", params=["generated", "odd"])
def data_dir(request):
    """Extract path, parametrized over the generated and edge-case extracts."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "my tables"), prefix=f"test_{uuid.uuid4().hex[:8]}_"
    )


@pytest.fixture
def files(spark, tmp_path):
    return FileStore(spark, str(tmp_path / "files"))


@pytest.fixture
def settings(spark):
    """A function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
