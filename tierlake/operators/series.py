"""Time series computations that avoid moving a whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    try_element_at,
)

from tierlake.functions.times import epoch_micros
from tierlake.operators.joins import lookup_join

_MICROS_PER_MINUTE = 60_000_000


def exponential_smoothing(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, alpha: float
) -> DataFrame:
    """Compute ``smoothed`` (``alpha * value + (1 - alpha) * previous level``) and ``forecast`` per key and day.

    ``df`` must have one non-null value per key and day, so the number of days bounds the length of a series.
    ``forecast`` is the previous level, or null on a key's first day.
    """

    def append_level(levels: Column, observed: Column) -> Column:
        previous = try_element_at(levels, lit(-1))
        return array_append(
            levels, coalesce(alpha * observed + (1 - alpha) * previous, observed)
        )

    series = df.groupBy(*keys).agg(
        sort_array(collect_list(struct(date_col, value_col))).alias("_days")
    )
    smoothed = series.withColumn(
        "_levels",
        aggregate(f"_days.{value_col}", array().cast("array<double>"), append_level),
    )
    return smoothed.select(
        *keys, "_levels", posexplode("_days").alias("_position", "_day")
    ).select(
        *keys,
        "_day.*",
        get("_levels", "_position").alias("smoothed"),
        get("_levels", col("_position") - 1).alias("forecast"),
    )


def running_max(
    df: DataFrame,
    group: Sequence[str],
    micros_col: str,
    value_col: str,
    output_col: str,
    strictly_before: bool = False,
) -> DataFrame:
    """Add ``output_col``, the running maximum of ``value_col`` per group, ordered by a time in microseconds.

    The maximum is computed in parallel within one-minute buckets. The window over the whole group scans
    only one row per minute, to carry the maximum forward between buckets.
    """
    frame_start = Window.unboundedPreceding
    frame_end = -1 if strictly_before else Window.currentRow
    prior_minutes_window = (
        Window.partitionBy(*group).orderBy("_minute").rowsBetween(frame_start, -1)
    )
    minute_window = (
        Window.partitionBy(*group, "_minute")
        .orderBy(micros_col)
        .rangeBetween(frame_start, frame_end)
    )

    bucketed = df.withColumn(
        "_minute", call_function("div", micros_col, lit(_MICROS_PER_MINUTE))
    )
    prior_max = bucketed.groupBy(*group, "_minute").agg(
        F.max(F.max(value_col)).over(prior_minutes_window).alias("_carried")
    )
    cumulative_max = greatest(F.max(value_col).over(minute_window), "_carried")
    return bucketed.join(prior_max, [*group, "_minute"], "left").select(
        *df.columns, cumulative_max.alias(output_col)
    )


def running_max_before(
    df: DataFrame, time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the maximum ``value_col`` over all strictly earlier rows, or null if there are none."""
    max_per_time = df.groupBy(time_col).agg(F.max(value_col).alias("_peak"))
    with_micros = max_per_time.withColumn("_micros", epoch_micros(time_col))
    prior_max = running_max(
        with_micros, [], "_micros", "_peak", output_col, strictly_before=True
    )
    return lookup_join(df, prior_max.select(time_col, output_col), [time_col])
