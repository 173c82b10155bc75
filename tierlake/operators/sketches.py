"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

# Per-partition sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 512

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def _sketch_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    sketch_fn: Callable[[str], Column],
) -> DataFrame:
    """Compute the non-null count (``filled_rows``) and ``sketch`` per group and ``key_column`` in a single pass."""
    agg_exprs = [
        struct(count(name).alias("filled_rows"), sketch_fn(name).alias("sketch")).alias(
            name
        )
        for name in columns
    ]
    per_column = (
        df.groupBy(*group_cols)
        .agg(*agg_exprs)
        .unpivot(list(group_cols), list(columns), "key_column", "_figures")
    )
    return per_column.select(*group_cols, "key_column", "_figures.*")


def _sketch_columns_two_stage(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    sketch_fn: Callable[[str], Column],
    merge_fn: Callable[[str], Column],
) -> DataFrame:
    """Run ``_sketch_columns`` as a salted two-stage aggregation, for a few groups that span all partitions."""
    salted = df.select(
        *group_cols,
        *columns,
        (spark_partition_id() % _MERGE_GROUPS).alias("_merge_group"),
    )
    return (
        _sketch_columns(salted, [*group_cols, "_merge_group"], columns, sketch_fn)
        .groupBy(*group_cols, "key_column")
        .agg(
            F.sum("filled_rows").alias("filled_rows"),
            merge_fn("sketch").alias("sketch"),
        )
    )


def heavy_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the heavy hitters of same-typed columns in a single pass, as (key_column, key_value, approx_rows).

    Returns every value with at least ``min_share`` of a column's non-null rows, and none with less than half
    of that. The count error is below ``min_share / 4`` of those rows, regardless of row order.
    """
    max_tracked = lit(math.ceil(15 / min_share))
    top_k = lit(math.ceil(2 / min_share))
    sketches = _sketch_columns_two_stage(
        df,
        [],
        columns,
        lambda name: call_function("approx_top_k_accumulate", name, max_tracked),
        lambda name: call_function("approx_top_k_combine", name, max_tracked),
    )
    estimates = sketches.select(
        "*", inline(call_function("approx_top_k_estimate", "sketch", top_k))
    )
    frequent = estimates.filter(
        isnotnull("item") & (col("count") >= 0.75 * min_share * col("filled_rows"))
    )
    return frequent.select(
        "key_column", col("item").alias("key_value"), col("count").alias("approx_rows")
    )


def running_distinct(
    df: DataFrame, period_col: str, columns: Sequence[str]
) -> DataFrame:
    """Count non-null rows and estimate in-period and cumulative distinct counts per period and ``key_column``."""
    sketches = _sketch_columns_two_stage(
        df,
        [period_col],
        columns,
        lambda name: hll_sketch_agg(name, _HLL_PRECISION),
        hll_union_agg,
    )
    cumulative = hll_union_agg("sketch").over(
        Window.partitionBy("key_column").orderBy(period_col)
    )
    estimates = {
        "approx_in_load": hll_sketch_estimate("sketch"),
        "approx_so_far": hll_sketch_estimate(cumulative),
    }
    return sketches.withColumns(estimates).drop("sketch")


def quantiles(
    df: DataFrame,
    group: str,
    measures: Sequence[str],
    percentiles: Mapping[str, float],
    accuracy: int = 1000,
) -> DataFrame:
    """Compute ``value_count`` and one column per percentile for each group and measure with non-null values.

    The percentiles are approximate, with a relative rank error of ``1 / accuracy``.
    """
    fractions = list(percentiles.values())
    estimates = _sketch_columns(
        df, [group], measures, lambda name: percentile_approx(name, fractions, accuracy)
    )
    return estimates.filter(col("filled_rows") > 0).select(
        group,
        col("key_column").alias("measure_name"),
        col("filled_rows").alias("value_count"),
        *[col("sketch")[index].alias(name) for index, name in enumerate(percentiles)],
    )
