from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path
from unittest import mock

import pytest

from tests.support import Folder, configured
from tradeloom.plans import bookkeeping
from tradeloom.session import build_session

# The tests run thousands of tiny plans, so JIT compilation time matters more than peak performance.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xms2g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(tmp_path) -> Folder:
    """Create an input folder with one empty file per table."""
    return Folder(tmp_path / "in")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def large_master_data():
    """Make jobs treat every table except the inbox as large, and assert that a table was prefiltered."""
    with (
        mock.patch.object(
            bookkeeping, "is_small", lambda df: "external_id" in df.columns
        ),
        mock.patch.object(
            bookkeeping, "prefilter", wraps=bookkeeping.prefilter
        ) as prefilter_spy,
    ):
        yield
    assert prefilter_spy.called


@pytest.fixture
def many_slices(configure):
    """Disable AQE partition coalescing so that groups span multiple partitions, as they would at scale."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
