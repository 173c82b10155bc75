"""Medallion pipeline for the weather feed: raw messages (bronze), typed readings (silver), window aggregates (gold)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, session_window, window
from pyspark.sql.streaming import StreamingQuery

from tierlake.functions.times import utc_ntz_to_instant, instant_to_utc_ntz
from tierlake.session import SHUFFLE_PARTITIONS, get_shuffle_partitions
from tierlake.streaming.readings import (
    MEASURES,
    filter_station_messages,
    parse_readings,
    filter_weather_messages,
)
from tierlake.streaming.store import BATCH_BYTES, StreamStore, StreamTable

WINDOW = timedelta(minutes=5)
WATERMARK_DELAY = "5 minutes"

BRONZE = StreamTable("bronze", "weather")
SILVER = StreamTable("silver", "weather")
GOLD = StreamTable("gold", "weather_summary")
STATION_HOURS = StreamTable("gold", "station_hours")
STATION_SESSIONS = StreamTable("gold", "station_sessions")


def _with_watermark(df: DataFrame, time_column: str) -> DataFrame:
    return df.withColumn("event_time", utc_ntz_to_instant(time_column)).withWatermark(
        "event_time", WATERMARK_DELAY
    )


def _flatten_window(df: DataFrame, window_column: str, prefix: str) -> DataFrame:
    """Replace a window struct with ``<prefix>_start`` and ``<prefix>_end`` columns."""
    bounds = [
        instant_to_utc_ntz(f"{window_column}.{bound}").alias(f"{prefix}_{bound}")
        for bound in ("start", "end")
    ]
    index = df.columns.index(window_column)
    return df.select(*df.columns[:index], *bounds, *df.columns[index + 1 :])


def ingest_bronze(store: StreamStore, messages: DataFrame) -> StreamingQuery:
    """Append raw weather messages to bronze so that downstream layers can always be rebuilt."""
    return store.append(filter_weather_messages(messages), BRONZE)


def parse_silver(store: StreamStore, batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Append one typed reading per bronze message. A malformed body yields nulls and never fails the stream."""
    return store.append(parse_readings(store.stream(BRONZE, batch_bytes)), SILVER)


def summarise_gold(store: StreamStore, readings: DataFrame) -> StreamingQuery:
    """Append each five-minute window's count and average measures once, after the watermark passes its end.

    The window's state is then evicted, and any late readings for it are dropped.
    """
    windows_df = (
        _with_watermark(readings, "reading_time")
        .groupBy(window("event_time", f"{WINDOW.seconds} seconds"))
        .agg(
            count("*").alias("readings"), *[avg(name).alias(name) for name in MEASURES]
        )
    )
    # Each task shuffles one row per window and few windows are open, but every state partition writes files per batch.
    shuffle_conf = {
        SHUFFLE_PARTITIONS: str(max(2, get_shuffle_partitions(store.spark) // 8))
    }
    return store.append(
        _flatten_window(windows_df, "window", "window"), GOLD, shuffle_conf
    )


def run_medallion(
    store: StreamStore, messages: DataFrame, batch_bytes: int = BATCH_BYTES
) -> list[StreamingQuery]:
    """Run the bronze, silver and gold queries, each reading its upstream table and resuming from its own checkpoint.

    Gold processes its backlog in a single batch so that the watermark does not drop readings already pending.
    """
    upstream_queries = [
        ingest_bronze(store, messages),
        parse_silver(store, batch_bytes),
    ]
    return [*upstream_queries, summarise_gold(store, store.stream(SILVER))]


def summarise_station_hours(store: StreamStore, messages: DataFrame) -> StreamingQuery:
    """Append per-station aggregates for each closed one-hour window, sliding every 15 minutes."""
    windows_df = (
        _with_watermark(
            parse_readings(filter_station_messages(messages), ["publisher"]),
            "reading_time",
        )
        .groupBy("publisher", window("event_time", "1 hour", "15 minutes"))
        .agg(
            count("*").alias("readings"),
            avg("temperature").alias("avg_temperature"),
            F.max("wind_speed").alias("max_wind_speed"),
            F.sum("precipitation").alias("sum_precipitation"),
        )
    )
    return store.append(_flatten_window(windows_df, "window", "window"), STATION_HOURS)


def track_station_sessions(
    store: StreamStore, messages: DataFrame, gap: str = "30 minutes"
) -> StreamingQuery:
    """Append each station's session window once the station has been inactive for longer than ``gap``."""
    sessions_df = (
        _with_watermark(
            filter_station_messages(messages).select("publisher", "enqueued_time"),
            "enqueued_time",
        )
        .groupBy("publisher", session_window("event_time", gap))
        .agg(count("*").alias("messages"))
    )
    # Merge sessions within each task first, so a high-volume gateway shuffles sessions instead of individual messages.
    local_merge_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    return store.append(
        _flatten_window(sessions_df, "session_window", "session"),
        STATION_SESSIONS,
        local_merge_conf,
    )
