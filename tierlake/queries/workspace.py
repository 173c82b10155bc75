"""Isolated workspaces for the built-in queries, so that runs never share tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlake.operators.loads import newest_load
from tierlake.plans.facts import publish_fact
from tierlake.session import make_work_path
from tierlake.sources.extracts import ExtractReader
from tierlake.sources.table import Lakehouse
from tierlake.streaming.store import StreamStore

# Source system name under which the built-in queries log their loads.
SOURCE_NAME = "head_office"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract from ``data_dir`` using its declared schema."""
    return ExtractReader(spark, data_dir).read(name)


def read_latest_codes_and_items(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the latest full extracts of the code table and the item dimension."""
    return [
        newest_load(read(spark, data_dir, name)) for name in ("entity_dim", "item_dim")
    ]


def create_lakehouse(spark: SparkSession) -> Lakehouse:
    """Create an empty lakehouse in the shared directory."""
    return Lakehouse(spark, make_work_path(spark, "lake"))


def create_stream_store(spark: SparkSession, live: bool = False) -> StreamStore:
    """Create an empty stream store in the shared directory, with a unique namespace prefix."""
    root = make_work_path(spark, "streams")
    return StreamStore(spark, root, prefix=root.rpartition("/")[2] + "_", live=live)


def published(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a table in a new lakehouse, overwriting data and schema, and read it back."""
    return create_lakehouse(df.sparkSession).table(name).replace(df).read()


def build_semantic_fact(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Build a semantic fact table in a new lakehouse and read it back."""
    return publish_fact(
        create_lakehouse(spark), name, ExtractReader(spark, data_dir).read
    ).read()
