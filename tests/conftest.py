"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager

import pytest

from peerlake import Warehouse, build_session, read_tables
from peerlake.runtime.files import Folder
from tests.datasets import EdgeCaseSchool, small_school, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # On data this small, full JIT optimization costs more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def school_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("school"), **small_school())


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[tuple]]:
    return EdgeCaseSchool(seed=1).tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def school(spark, school_dir):
    return read_tables(spark, school_dir)


@pytest.fixture
def tables_of(spark, tmp_path_factory):
    """Return a factory that builds tables from rows. Omitted tables are empty."""
    return lambda **rows: read_tables(
        spark, write_tables(tmp_path_factory.mktemp("rows"), **rows)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def power_cut(monkeypatch):
    """Return a context manager that simulates a crash between writing data and committing it."""

    def fail_rename(*_):
        raise OSError("power cut")

    @contextmanager
    def crash_before_commit():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(Folder, "rename", fail_rename)
            yield

    return crash_before_commit


@pytest.fixture
def large_table_plans(spark):
    """Disable automatic broadcast joins so Spark plans joins as it would for large tables."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.set(conf_key, original_threshold)
