"""Shared fixtures: the Spark session and the input folders."""

import os
from functools import partial
from pathlib import Path

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings

from fieldlore import Settings, build_session
from fieldlore.session import run_concurrently
from fieldlore.sources.store import TableStore
from tests.support import odd_portal, tables

# Every example runs Spark jobs, so use a small, deterministic set of examples.
hypothesis_settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a non-UTC time zone, since results must not depend on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """The smallest sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Sample tables that are large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(spark, sample_dir, tmp_path_factory):
    """The sample tables with injected nulls, blanks, duplicate rows and duplicate keys."""
    return tables.write_dirty_copy(sample_dir, tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """A small, handwritten portal dataset of edge cases."""
    return tables.write_tables(tmp_path_factory.mktemp("odd"), **odd_portal.TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Empty versions of all input tables."""
    return tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def on_inputs(spark, request):
    """Run a check against each named input folder, concurrently to save time."""

    def run_checks(check, names=("sample", "dirty", "odd", "empty")):
        def check_input(name, folder):
            try:
                check(folder)
            except Exception as error:
                error.add_note(f"on the {name} tables")
                raise

        folders = {name: request.getfixturevalue(f"{name}_dir") for name in names}
        run_concurrently(
            spark, *[partial(check_input, *item) for item in folders.items()]
        )

    return run_checks


@pytest.fixture
def input_dir(request):
    """The input folder selected by an indirect parameter, such as ``sample``."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def make_input(spark, tmp_path_factory):
    """Write an input folder from lists of rows; omitted tables are empty."""
    return lambda **rows: tables.write_tables(tmp_path_factory.mktemp("input"), **rows)


@pytest.fixture
def settings(tmp_path):
    """Settings with a new output folder."""
    return Settings(output_dir=str(tmp_path / "output"))


@pytest.fixture
def store(spark, settings):
    """A table store backed by the output folder of ``settings``."""
    return TableStore(spark, settings.output_dir)


@pytest.fixture
def session_conf(spark):
    """Override the shared session's configuration for one test."""
    original_conf = {}

    def override_conf(conf):
        for key, value in conf.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
