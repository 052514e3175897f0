import itertools
import os
from pathlib import Path

import pytest

from lurelake import Store, build_session
from lurelake.sources.tables import Table
from tests.samples import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession in a time zone with daylight saving, which must not affect any result.

    As on a cluster, failed tasks are retried, and workers start in a directory from which they
    cannot import the package.
    """
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("spark"))
        session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """The directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path):
    """An empty store."""
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A directory containing a small edge-case dataset. Tests must not modify it."""
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture
def odd_store(spark, odd_dir):
    """A store seeded with the edge-case dataset."""
    return Store(spark, odd_dir).working_copy()


@pytest.fixture
def settings(spark):
    """A function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def crash(monkeypatch):
    """A function that injects a failure into one table write, just before or after the save."""

    def inject_failure(table_name, after_saving=False, on_write=1):
        original_save = Table._save
        write_counter = itertools.count(1)

        def failing_save(table, *args):
            if table.layout.name != table_name or next(write_counter) != on_write:
                return original_save(table, *args)
            if after_saving:
                original_save(table, *args)
            raise OSError("simulated crash")

        monkeypatch.setattr(Table, "_save", failing_save)

    return inject_failure
