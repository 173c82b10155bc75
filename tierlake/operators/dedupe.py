"""Deduplicate rows by key and detect key constraint violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, when

from tierlake.functions.columns import all_not_null


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, sorting by ``order_by`` and then the remaining columns, descending with nulls last.

    Null keys are grouped together. The ordering is total, so the result is independent of partitioning and row order.
    Each task deduplicates its rows before the shuffle, so a heavy key shuffles only one row per task.
    """
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    if not sort_cols:
        return df.distinct()
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, sort_cols))
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys and keys containing nulls, with row count, distinct row count and ``problem`` type."""
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_counts = row_counts.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("variants")
    )
    violation_type = (
        when(~all_not_null(keys), "null_key")
        .when(col("variants") > 1, "conflict")
        .when(col("row_count") > 1, "repeat")
    )
    return key_counts.withColumn("problem", violation_type).dropna(subset="problem")
