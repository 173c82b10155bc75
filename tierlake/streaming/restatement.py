"""Recompute gold windows from bronze to include late-arriving readings dropped by the watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, expr

from tierlake.functions.times import floor_time
from tierlake.operators.joins import anti_join, broadcast_if_small
from tierlake.plans.loading import upsert_rows
from tierlake.session import materialize
from tierlake.sources.table import StoredTable
from tierlake.streaming.medallion import WATERMARK_DELAY, WINDOW
from tierlake.streaming.readings import MEASURES, parse_readings
from tierlake.streaming.store import StreamTable

RESTATED_GOLD = StreamTable("gold", "weather_restated")

_WINDOW_KEY = ["window_start", "window_end"]
_IS_LATE = f"fetched_time >= window_end + INTERVAL {WATERMARK_DELAY}"


def _filter_closed_windows(bronze_df: DataFrame) -> DataFrame:
    window_start = floor_time("enqueued_time", WINDOW)
    watermark = bronze_df.selectExpr(
        f"max(enqueued_time) - INTERVAL {WATERMARK_DELAY}"
    ).scalar()
    windowed_df = bronze_df.withColumns(
        {"window_start": window_start, "window_end": window_start + WINDOW}
    )
    return windowed_df.filter(col("window_end") <= watermark)


def _figures(messages: DataFrame) -> DataFrame:
    counts = [
        count("*").alias("readings"),
        count_if(expr(_IS_LATE)).alias("late_readings"),
    ]
    readings = parse_readings(messages, [*_WINDOW_KEY, "fetched_time"])
    return readings.groupBy(*_WINDOW_KEY).agg(
        *counts, *[avg(name).alias(name) for name in MEASURES]
    )


def _to_gold_schema(windows_df: DataFrame) -> DataFrame:
    return windows_df.select(
        *_WINDOW_KEY,
        "readings",
        *MEASURES,
        col("window_start").cast("date").alias("window_day"),
    )


def aggregate_on_time_windows(bronze_df: DataFrame) -> DataFrame:
    """Aggregate the closed windows, excluding readings fetched after the watermark delay elapsed."""
    return _figures(_filter_closed_windows(bronze_df).filter(f"NOT {_IS_LATE}"))


def append_new_windows(gold_table: StoredTable, windows_df: DataFrame) -> None:
    """Append the windows missing from the gold table, creating it with daily partitions if it does not exist."""
    gold_df = _to_gold_schema(windows_df)
    gold_table.append(
        anti_join(
            gold_df,
            gold_table.create_if_absent(gold_df.schema, ["window_day"]).read(),
            ["window_start"],
        )
    )


def restate_gold(bronze_df: DataFrame, gold_table: StoredTable) -> DataFrame:
    """Recompute and upsert closed windows with late readings, and return them with their ``old_`` and new averages.

    Only messages in those windows are parsed, and only daily partitions with a changed window are rewritten.
    """
    messages = _filter_closed_windows(bronze_df)
    late_windows_df = materialize(
        messages.filter(_IS_LATE).select("window_start").distinct(), "late_windows"
    )
    recomputed_df = _figures(
        messages.join(broadcast_if_small(late_windows_df), "window_start", "left_semi")
    )
    previous_df = gold_table.read().select(
        "window_start", *[col(name).alias(f"old_{name}") for name in MEASURES]
    )
    columns = [
        *_WINDOW_KEY,
        "readings",
        "late_readings",
        *previous_df.columns[1:],
        *MEASURES,
    ]
    corrections_df = materialize(
        recomputed_df.join(previous_df, "window_start", "left").select(*columns),
        "corrections",
    )
    updates_df = _to_gold_schema(corrections_df)
    merge_keys = ["window_start", "window_day"]
    upsert_rows(
        gold_table,
        updates_df,
        merge_keys,
        reach=gold_table.partitions_matching(updates_df, merge_keys),
    )
    return corrections_df
