"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from tests.builders import make_box, make_zones_df
from tests.compare import connect_duckdb
from tripmesh.operators import od
from tripmesh.session import build_session
from tripmesh.sources.filesystem import HadoopDirectory


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with its own DST transitions; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow two attempts per task so that tests can inject task failures.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="session")
def larger_duck(larger_dir):
    return connect_duckdb(larger_dir)


@pytest.fixture(scope="session")
def town(spark):
    """Sample zones: 1 has a hole, 4 and 12 overlap, 20 is multipart, one has a null id and one a null geometry."""
    return make_zones_df(
        spark,
        [
            ("internal", 1, [[make_box(0, 0, 4, 4), make_box(1, 1, 2, 2)]]),
            ("internal", 4, [[make_box(4, 0, 8, 4)]]),
            ("internal", 12, [[make_box(6, 0, 10, 4)[::-1]]]),
            ("internal", 20, [[make_box(0, 6, 1, 7)], [make_box(3, 6, 4, 7)]]),
            ("internal", None, [[make_box(6, 6, 7, 7)]]),
            ("internal", 30, None),
            ("external", 1, [[make_box(20, 0, 30, 10)]]),
        ],
    )


@pytest.fixture(scope="session")
def town_index(town):
    return od.index_flow_zones(town)


@pytest.fixture
def configure(spark):
    """Provide a function that sets Spark config options and unsets them after the test."""
    overrides = {}

    def set_conf(settings):
        overrides.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def stop(monkeypatch):
    """Provide a function that interrupts an action after the named output is written but before it is committed."""
    create_text = HadoopDirectory.create_text

    def run_until_commit(name, action):
        def failing_create_text(directory, *args):
            if directory.path.endswith(name):
                raise InterruptedError("stopped by the test")
            create_text(directory, *args)

        with monkeypatch.context() as patched, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patched.setattr(HadoopDirectory, "create_text", failing_create_text)
            action()

    return run_until_commit
