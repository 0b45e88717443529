from __future__ import annotations

import itertools
import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from subpop import settings
from subpop.sources.records import RecordLog
from subpop.sources.tables import create_small_table
from tests import made_up_tables

TEST_SPARK_CONF = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        # Retry failed tasks once, since a cluster would retry them too.
        SparkSession.builder.master("local[*, 2]")
        .appName("subpop-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(base_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config(map=TEST_SPARK_CONF)
        # DST starts in this zone on 9 March 2025, which must not affect timestamp_ntz values.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up_tables.write(
        tmp_path_factory.mktemp("awkward"), **made_up_tables.awkward()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up_tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark):
    """Create a DataFrame from rows and a DDL schema string."""
    return lambda rows, schema: create_small_table(spark, rows, schema)


@pytest.fixture
def column_of(table):
    """Create a DataFrame with a single double column ``x``."""
    return lambda values: table([(value,) for value in values], "x double")


@pytest.fixture
def configure(spark):
    """Override a session config for the duration of the test."""
    previous_values = []

    def set_conf(key, value):
        previous_values.append((key, spark.conf.get(key, None)))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, previous in reversed(previous_values):
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@pytest.fixture
def as_if_huge(configure):
    """Force the large-data code paths: no broadcast, salted joins and summarized groups."""
    configure(settings.BROADCAST_BYTES.key, 0)
    configure(settings.ROWS_PER_TASK.key, 200)
    configure(settings.SMALL_GROUP_ROWS.key, 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that simulates a crash just before or after the n-th log append."""

    @contextmanager
    def inject_failure(n, after_writing=False):
        original_append = RecordLog.append
        call_counter = itertools.count(1)

        def append_or_fail(log, record):
            should_fail = next(call_counter) == n
            if after_writing or not should_fail:
                original_append(log, record)
            if should_fail:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(RecordLog, "append", append_or_fail)
            yield

    return inject_failure


@pytest.fixture
def text_files(tmp_path):
    """Write a ``{name: content}`` mapping of files to a temporary directory and return its path."""
    text_dir = tmp_path / "text"
    text_dir.mkdir()

    def write_files(files):
        for name, content in files.items():
            (text_dir / name).write_bytes(content)
        return str(text_dir)

    return write_files
