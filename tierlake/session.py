"""Spark session configuration and the shared directory for intermediate data."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tierlake.sources.files import make_unique_path, remove_if_owned

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Parquet is written in the proleptic Gregorian calendar, so dates before 1900 keep their value.
PROLEPTIC_WRITES = {
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run over many tables reuses far more generated classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each column's call site adds seconds when a plan has hundreds of columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **PROLEPTIC_WRITES,
}

# A task needs about 100 MB of memory to sort and aggregate this many fact rows.
ROWS_PER_TASK = 250_000

_materialized_paths: list[str] = []


def build_session(
    app_name: str = "tierlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. On exit, restore previous values and unset keys that had none."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def tasks_sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily scale the partition count with the size of ``rows`` to keep task size bounded.

    Settings are left unchanged if the session already has enough shuffle partitions.
    """
    spark = rows.sparkSession
    num_tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    settings = {
        SHUFFLE_PARTITIONS: str(num_tasks),
        "spark.sql.files.minPartitionNum": str(num_tasks),
        # AQE coalesces and splits partitions by compressed size, but the data is ten times larger in task memory.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with scoped_settings(
        spark, settings if num_tasks > get_shuffle_partitions(spark) else {}
    ):
        yield


def make_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the directory shared by all executors."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tierlake-"))
        shared_dir = spark.sparkContext.getCheckpointDir()
    return make_unique_path(f"{shared_dir.rstrip('/')}/{label}_")


def _read_materialized(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to the shared directory and read them back.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate
    size statistics for planning the next join.
    """
    path = make_work_path(rows.sparkSession, label)
    _materialized_paths.append(path)
    return _read_materialized(path, rows)


def cleanup_materialized(spark: SparkSession) -> None:
    """Delete all data materialized by this process. Call only after dependent results have been written."""
    while _materialized_paths:
        remove_if_owned(spark, _materialized_paths.pop())


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Context manager version of ``materialize`` that deletes the files on exit."""
    path = make_work_path(rows.sparkSession, label)
    try:
        yield _read_materialized(path, rows)
    finally:
        remove_if_owned(rows.sparkSession, path)
