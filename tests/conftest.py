"""Shared fixtures: one Spark session for all tests, plus their input and output directories."""

from __future__ import annotations

import os
import sys
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.odd_rows import write_edge_case_extracts
from tierlake.plans.run_log import RunLog
from tierlake.queries.workspace import create_stream_store
from tierlake.session import build_session
from tierlake.sources.files import Folder
from tierlake.sources.table import Lakehouse

# The tests run many tiny jobs, so use the JVM's C1 compiler and its fastest process launch mechanism.
_JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseSerialGC",
    "-Xms2g",
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with task retries, using a daylight saving time zone to expose time zone dependencies."""
    session = build_session(
        "tierlake-tests",
        "local[4,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
            # On local disk, parallel file listing and Spark's default checkpoint file handling only add overhead.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
        },
    )
    yield session
    session.stop()


def _sample_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Sample data directory with enough rows for statistical checks."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Sample data directory with enough rows to train on rare labels."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory) -> str:
    """The small extracts with extra nulls, duplicate keys and skew: copies of one row make up a third of each table."""
    return write_edge_case_extracts(small_data, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def log(lake) -> RunLog:
    return RunLog(lake)


@pytest.fixture
def store(spark):
    return create_stream_store(spark)


@pytest.fixture
def outage(monkeypatch):
    """Within ``with outage(name):``, fail the job after it writes that table's files but before it commits them."""
    create_text = Folder.create_text

    @contextmanager
    def simulate_outage(name: str, after_writes: int = 0):
        allowed_writes = iter(range(after_writes))

        def failing_create_text(folder: Folder, file_name: str, text: str) -> None:
            if Path(folder.path).name == name and next(allowed_writes, None) is None:
                raise OSError("the storage is unreachable")
            create_text(folder, file_name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="the storage is unreachable"
        ):
            patch.setattr(Folder, "create_text", failing_create_text)
            yield

    return simulate_outage
