"""Shared fixtures, including the Spark session and input data directories."""

import os
from itertools import count

import pytest

from stopwise.operators.skew import MIN_SLICE_ROWS_OPTION
from stopwise.session import build_session
from stopwise.sources.tables import Table

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On tables this small, the JVM's optimizing compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # This time zone has a DST transition on 8 March 2026, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        # Fail fast when a barrier stage lacks slots instead of waiting ten minutes.
        "spark.scheduler.barrier.maxConcurrentTasksCheck.maxFailures": "1",
        "spark.scheduler.barrier.maxConcurrentTasksCheck.interval": "1s",
    }
    session = build_session("stopwise tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_options(spark):
    """Return a function that overrides session options for the duration of a test."""
    previous_values = []

    def apply(options):
        for name, value in options.items():
            previous_values.append((name, spark.conf.get(name, None)))
            spark.conf.set(name, value)

    yield apply
    for name, value in reversed(previous_values):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(set_options):
    """Force the large-table code paths: disable broadcast joins and split skewed groups."""
    set_options(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_SLICE_ROWS_OPTION: "2"}
    )


@pytest.fixture
def crash_before_write(monkeypatch):
    """Return a function that makes one write to the named table fail after `skip` writes to it."""

    def inject_failure(table_name, skip=0):
        original_write = Table._write
        write_counter = count()

        def failing_write(table, *args):
            if table.path.endswith(f"/{table_name}") and next(write_counter) == skip:
                raise OSError("simulated crash")
            return original_write(table, *args)

        monkeypatch.setattr(Table, "_write", failing_write)

    return inject_failure


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
