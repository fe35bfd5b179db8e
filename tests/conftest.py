"""Shared fixtures. TEST_DATA_DIR is the sample data directory; TEST_TABLES selects one of its subdirectories."""

import os

import duckdb
import pytest

from leadloom.queries.settings import WEBHOOK_SECRET
from leadloom.session import CHECKPOINT_DIR, build_session
from leadloom.sources import filesystem
from leadloom.sources.dataset import INPUT_SCHEMAS
from leadloom.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Dummy secret, used only to sign the requests in the sample tables.
        WEBHOOK_SECRET: "invented-test-secret",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_TABLES", "sf0.01")
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def scratch_left(spark, monkeypatch):
    """Return a function that reports whether each scratch directory created by the test still exists."""
    created_folders = []
    make_folder = filesystem.make_folder

    def make_and_track_folder(*args, **kwargs):
        created_folders.append(make_folder(*args, **kwargs))
        return created_folders[-1]

    monkeypatch.setattr(filesystem, "make_folder", make_and_track_folder)
    return lambda: [filesystem.exists(spark, folder) for folder in created_folders]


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
