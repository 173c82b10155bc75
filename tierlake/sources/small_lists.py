"""Move small control datasets, such as control rows, load times and results, between the driver and Spark."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# More than a decade of hourly loads or two centuries of daily partitions.
MAX_COLLECT_ROWS = 100_000


def collect_bounded(df: DataFrame, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise ``ValueError`` rather than truncate above ``MAX_COLLECT_ROWS``."""
    rows = df.limit(MAX_COLLECT_ROWS + 1).collect()
    if len(rows) > MAX_COLLECT_ROWS:
        raise ValueError(f"there are over {MAX_COLLECT_ROWS} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples. Using Arrow gives Spark exact size statistics and starts no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
