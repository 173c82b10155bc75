"""Skew-safe ordering, repair and merging of version histories. No single task processes all rows of a key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    least,
    row_number,
    struct,
    when,
)

from tierlake.functions.columns import all_not_null
from tierlake.functions.times import timestamp_ntz_literal
from tierlake.operators.joins import lookup_join
from tierlake.operators.versions import END, START
from tierlake.session import materialize


def number_distinct_times(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return each key's distinct timestamps with a zero-based index (``number``) and per-key count (``moments``).

    Timestamps are ranked within each day, so the per-key window processes only one row per day.
    """
    day_window = Window.partitionBy(*keys, "_day")
    key_window = Window.partitionBy(*keys)
    times = (
        df.select(*keys, time_col)
        .distinct()
        .withColumn("_day", col(time_col).cast("date"))
    )
    times = times.withColumn(
        "_from_end", row_number().over(day_window.orderBy(desc(time_col)))
    )
    daily_counts = times.groupBy(*keys, "_day").agg(F.max("_from_end").alias("_size"))
    running_count, total = (
        F.sum("_size").over(window)
        for window in (key_window.orderBy("_day"), key_window)
    )
    joined = times.join(
        daily_counts.withColumns({"_through_day": running_count, "moments": total}),
        [*keys, "_day"],
    )
    return joined.select(
        *keys,
        time_col,
        (col("_through_day") - col("_from_end")).alias("number"),
        "moments",
    )


def get_next_times(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return each key's distinct timestamps with the following timestamp as ``next_time``."""
    numbered = number_distinct_times(df, keys, time_col).drop("moments")
    following = numbered.select(
        *keys, (col("number") - 1).alias("number"), col(time_col).alias("next_time")
    )
    return numbered.join(following, [*keys, "number"], "left").drop("number")


def repair_versions(
    versions: DataFrame, keys: Sequence[str], sid_col: str, placeholder_start: datetime
) -> DataFrame:
    """Repair overlaps and tag each row with a ``repair_action``. A key's 'kept' and 'repaired' versions never overlap.

    Invalid rows are left unchanged and tagged 'no_key', 'placeholder', 'empty', or 'duplicate' if a row with a
    higher ``sid_col`` has the same start. Every other row ends no later than the next one starts, and is current
    if it has no end.
    """
    action = col("repair_action")
    invalid_reason = (
        when(~all_not_null(keys), "no_key")
        .when(col(START) >= timestamp_ntz_literal(placeholder_start), "placeholder")
        .when(col(END) <= col(START), "empty")
    )
    tagged_df = versions.withColumn("repair_action", invalid_reason)
    valid_df = tagged_df.filter(action.isNull())
    starts = materialize(
        valid_df.groupBy(*keys, START).agg(F.max(sid_col).alias("_winner")),
        "version_starts",
    )
    joined = lookup_join(
        valid_df,
        starts.join(get_next_times(starts, keys, START), [*keys, START]),
        [*keys, START],
    )

    has_max_sid = col(sid_col) == col("_winner")
    new_end = least(END, "next_time")
    is_unchanged = new_end.eqNullSafe(col(END)) & new_end.isNull().eqNullSafe(
        col("is_current")
    )
    repaired = joined.withColumns(
        {
            END: when(has_max_sid, new_end).otherwise(col(END)),
            "is_current": when(has_max_sid, new_end.isNull()).otherwise(
                col("is_current")
            ),
            "repair_action": when(~has_max_sid, "duplicate")
            .when(is_unchanged, "kept")
            .otherwise("repaired"),
        }
    )
    return repaired.select(*tagged_df.columns).union(
        tagged_df.filter(action.isNotNull())
    )


def merge_timelines(
    histories: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Merge histories into maximal intervals (``valid_from``, ``valid_to``) per key in which no effective row changes.

    Where a history's rows overlap, the latest start takes precedence, with ties broken by the greatest values of
    the other columns. The row is returned as a struct named after the history, or null if no row is effective.

    To avoid exploding a row into every interval it spans, it is assigned to a few aligned blocks of 2 ** level
    intervals, as in a segment tree. Each interval then looks up the one block that contains it at each level.
    """

    def to_intervals(name: str, df: DataFrame) -> DataFrame:
        row_struct = struct(
            START,
            *[column for column in df.columns if column not in (*keys, START, END)],
        )
        valid_df = df.filter(
            all_not_null(keys) & (isnull(END) | (col(START) < col(END)))
        )
        return valid_df.select(*keys, START, END, row_struct.alias(name))

    interval_dfs = [to_intervals(name, df) for name, df in histories.items()]
    intervals = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        interval_dfs,
    )
    endpoints = intervals.select(
        *keys, explode(array_compact(array(START, END))).alias("valid_from")
    )
    boundaries = materialize(
        number_distinct_times(endpoints, keys, "valid_from"), "moments"
    )
    intervals = intervals.join(
        boundaries.toDF(*keys, START, "first", "moments"), [*keys, START]
    )
    intervals = intervals.join(
        boundaries.drop("moments").toDF(*keys, END, "beyond"), [*keys, END], "left"
    )

    latest_row_aggs = [F.max(name).alias(name) for name in histories]
    block_keys = [*keys, "level", "block"]
    blocks = (
        intervals.withColumn("beyond", coalesce("beyond", "moments"))
        .withColumn(
            "level", expr("explode(sequence(0, length(bin(beyond - first)) - 1))")
        )
        .withColumns(
            {
                "low": expr("shiftright(first - 1, level) + 1"),
                "high": expr("shiftright(beyond, level)"),
            }
        )
        .filter("low < high")
        .withColumn("block", expr("explode(array_distinct(array(low, high - 1)))"))
        .groupBy(*block_keys)
        .agg(*latest_row_aggs)
    )
    levels = boundaries.withColumn(
        "level", expr("explode(sequence(0, length(bin(moments)) - 1))")
    )
    candidates = lookup_join(
        levels.withColumn("block", expr("shiftright(number, level)")),
        blocks,
        block_keys,
    )
    states = materialize(
        candidates.groupBy(*keys, "number", "valid_from").agg(*latest_row_aggs),
        "states",
    )

    state = struct(*histories)
    previous_states = states.select(
        *keys, (col("number") + 1).alias("number"), state.alias("_before")
    )
    changes = states.join(previous_states, [*keys, "number"], "left").filter(
        ~state.eqNullSafe(col("_before"))
    )
    changes = materialize(changes.drop("number", "_before"), "state_changes")
    ends = get_next_times(changes, keys, "valid_from").withColumnRenamed(
        "next_time", "valid_to"
    )
    return ends.join(changes, [*keys, "valid_from"])
