"""Reports on the archived broker feed: offsets, lateness and measure quantiles."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from tierlake.functions.times import epoch_micros, floor_time
from tierlake.operators.series import running_max_before
from tierlake.operators.sketches import quantiles
from tierlake.streaming.medallion import WINDOW
from tierlake.streaming.readings import MEASURE_COLUMNS, parse_readings


def summarize_partition_offsets(messages: DataFrame) -> DataFrame:
    """Report each topic partition's offset range, redelivered and missing message counts, and maximum consumer lag."""
    lag = epoch_micros("fetched_time") - epoch_micros("enqueued_time")
    offset_stats = messages.groupBy("sequence_number", "partition_id", "topic").agg(
        count("*").alias("deliveries"), F.max(lag).alias("lag")
    )
    first_offset = F.min("sequence_number")
    end_offset = F.max("sequence_number") + 1
    distinct_count = count("*")
    return offset_stats.groupBy("topic", "partition_id").agg(
        first_offset.alias("first_offset"),
        end_offset.alias("end_offset"),
        distinct_count.alias("messages"),
        (F.sum("deliveries") - distinct_count).alias("redelivered"),
        (end_offset - first_offset - distinct_count).alias("missing"),
        F.max("lag").alias("max_lag_us"),
    )


def measure_lateness(
    messages: DataFrame, delays_in_minutes: Sequence[int]
) -> DataFrame:
    """Count the messages that would be late and those that would miss their window, per partition and watermark delay.

    Each message's watermark is based on ``front``, the maximum event time of all messages fetched before it.
    """

    def build_lateness_metrics(delay: int) -> Column:
        watermark = col("front") - timedelta(minutes=delay)
        return struct(
            lit(delay).alias("delay_minutes"),
            count("*").alias("messages"),
            count_if(col("enqueued_time") < watermark).alias("late_messages"),
            count_if(col("window_end") <= watermark).alias("lost_messages"),
        )

    timestamps = messages.select("partition_id", "enqueued_time", "fetched_time")
    return (
        running_max_before(timestamps, "fetched_time", "enqueued_time", "front")
        .withColumn("window_end", floor_time("enqueued_time", WINDOW) + WINDOW)
        .groupBy("partition_id")
        .agg(array(*map(build_lateness_metrics, delays_in_minutes)).alias("per_delay"))
        .select("partition_id", inline("per_delay"))
    )


def hourly_quantiles(messages: DataFrame) -> DataFrame:
    """Compute approximate 5th, 50th and 95th percentiles per hour and measure."""
    measures = parse_readings(messages).select(
        floor_time("reading_time", timedelta(hours=1)).alias("hour_start"),
        *[col(name).alias(key) for key, name in MEASURE_COLUMNS.items()],
    )
    return quantiles(
        measures,
        "hour_start",
        list(MEASURE_COLUMNS),
        {"p05": 0.05, "p50": 0.5, "p95": 0.95},
    )
