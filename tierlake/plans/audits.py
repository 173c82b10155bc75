"""Data quality checks for run logs and fact tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tierlake.functions.columns import is_true, null_to_zero
from tierlake.operators.joins import anti_join, lookup_join
from tierlake.operators.loads import LOAD_TIME

_TABLE_KEY = ["layer", "schema_name", "table_name"]


def _union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    return reduce(
        DataFrame.union,
        [df.withColumn(label_col, lit(name)) for name, df in dfs.items()],
    )


def summarize_log_health(log: DataFrame) -> DataFrame:
    """Summarize the runs, failed runs, last success and changed records per layer and table.

    A run is identified by its source and run hour, and is successful if any of its attempts succeeded.
    """
    # Wrap the join key in a struct so that null names compare equal.
    attempts = log.dropna(subset=[LOAD_TIME, "is_successful_flag"]).withColumn(
        "table", struct(*_TABLE_KEY)
    )
    changed_count = when(
        col("is_successful_flag"),
        null_to_zero("new_records").cast("bigint") + null_to_zero("updated_records"),
    )
    runs = attempts.groupBy("table", LOAD_TIME, "source_name").agg(
        F.max(changed_count).alias("changed")
    )
    last_successes = (
        attempts.filter("is_successful_flag")
        .groupBy("table")
        .agg(F.max(LOAD_TIME).alias("last_success"))
    )
    is_failed = isnull("changed")
    return (
        lookup_join(runs, last_successes, ["table"])
        .groupBy(*[f"table.{name}" for name in _TABLE_KEY])
        .agg(
            count("*").alias("runs"),
            count_if(is_failed).alias("failed_runs"),
            F.max("last_success").alias("last_success_ts"),
            count_if(is_failed & ~is_true(col(LOAD_TIME) <= col("last_success"))).alias(
                "failures_since"
            ),
            null_to_zero(F.sum("changed")).alias("changed_records"),
        )
    )


def check_log_coverage(
    raw_tables: Mapping[str, DataFrame], log: DataFrame
) -> DataFrame:
    """Return the row count and ``log_status`` of every load found in a raw table or the raw log.

    The status is 'succeeded', 'failed' or 'unlogged'. A logged load that wrote no data has a row count of 0.
    """
    load_keys = ["table_name", LOAD_TIME]
    raw_df = _union_with_label(
        {name: df.select(LOAD_TIME) for name, df in raw_tables.items()}, "table_name"
    )
    log_statuses = (
        log.filter(
            (col("layer") == "raw")
            & col("table_name").isin(*raw_tables)
            & isnotnull(LOAD_TIME)
        )
        .groupBy(*load_keys)
        .agg(
            when(bool_or("is_successful_flag"), "succeeded")
            .otherwise("failed")
            .alias("log_status")
        )
    )
    row_counts = raw_df.groupBy(*load_keys).agg(count("*").alias("row_count"))
    return row_counts.join(log_statuses, load_keys, "full").fillna(
        {"row_count": 0, "log_status": "unlogged"}
    )


def compute_control_totals(
    df: DataFrame, keys: list[str], amount_col: str
) -> DataFrame:
    """Compute the row count and the sum of ``amount_col`` per key."""
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"), F.sum(amount_col).alias(amount_col)
    )


def find_orphan_keys(
    fact: DataFrame, dimension_keys: Mapping[str, DataFrame], amount_col: str
) -> DataFrame:
    """Return the row count and amount for each ``key_column`` and ``key_value`` missing from its dimension.

    ``dimension_keys`` maps each foreign key column to a single-column DataFrame of its dimension's keys. The fact
    table is scanned once and aggregated per value before any join. Null keys always count as orphans.
    """
    valid_keys = _union_with_label(dimension_keys, "key_column").toDF(
        "key_value", "key_column"
    )
    fact_keys = fact.unpivot(
        [amount_col], list(dimension_keys), "key_column", "key_value"
    )
    return anti_join(
        compute_control_totals(fact_keys, ["key_column", "key_value"], amount_col),
        valid_keys,
        valid_keys.columns,
    )
