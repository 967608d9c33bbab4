import os
from pathlib import Path

import pytest

from starcellar.session import build_session
from tests.support.odd_tables import make_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def local_dir(tmp_path_factory):
    """Spark's local directory for shuffle files. It is fixed at JVM startup, so all test packages must share it."""
    folder = tmp_path_factory.getbasetemp() / "local"
    folder.mkdir(exist_ok=True)
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv("SPARK_LOCAL_DIRS", str(folder))
        yield folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory, local_dir):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.log.level": "FATAL",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def session_with(spark):
    """Return a factory that creates a new session with the given config overrides."""

    def make_session(overrides):
        session = spark.newSession()
        for key, value in overrides.items():
            session.conf.set(key, value)
        return session

    return make_session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path):
    """Return a factory that writes the given rows to a directory of tables and returns its path."""
    return lambda **rows_by_table: write_tables(tmp_path / "tables", **rows_by_table)
