"""Data quality streams for the weather feed: quarantine, deduplication and schema drift tracking."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit
from pyspark.sql.streaming import StreamingQuery

from tierlake.functions.json_values import json_type, parse_json_members, json_string
from tierlake.functions.text import try_decode_utf8
from tierlake.functions.times import floor_time
from tierlake.operators.joins import anti_join, prevent_broadcast
from tierlake.streaming.readings import (
    MESSAGE_KEY,
    READING_COLUMNS,
    validate_messages,
    parse_readings,
    filter_weather_messages,
)
from tierlake.streaming.store import (
    StreamStore,
    StreamTable,
    append_batch,
    build_batch_metadata,
    is_batch_committed,
)

CLEAN = StreamTable("silver", "weather_clean")
QUARANTINE = StreamTable("silver", "weather_quarantine")
DEDUPLICATED_READINGS = StreamTable("silver", "weather_distinct")
PAYLOAD_FIELDS = StreamTable("gold", "payload_fields")


def divert_faulty(store: StreamStore, messages: DataFrame) -> StreamingQuery:
    """Append valid weather messages to the clean table and quarantine invalid ones with their raw body and a reason."""
    validated_df = validate_messages(filter_weather_messages(messages))
    clean_table = store.stored(CLEAN).create_if_absent(messages.schema)
    quarantine_table = store.stored(QUARANTINE).create_if_absent(validated_df.schema)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(quarantine_table, batch_df.filter("reason IS NOT NULL"), batch_id)
        append_batch(
            clean_table,
            batch_df.filter("reason IS NULL").drop("reason", "bad_field"),
            batch_id,
        )

    return store.each_batch(validated_df, QUARANTINE, route_batch)


def drop_redeliveries(store: StreamStore, messages: DataFrame) -> StreamingQuery:
    """Deduplicate messages and append one reading per broker record, however often or late it is delivered.

    Duplicates share an event time, so each batch is checked only against the keys in its own hourly partitions.
    Unlike Spark's stateful deduplication, this needs no watermark that drops late rows, keeps no
    unbounded state, and collapses duplicates before the shuffle.
    """
    keys = [*MESSAGE_KEY, "reading_hour"]
    bucketed_df = filter_weather_messages(messages).withColumn(
        "reading_hour", floor_time("enqueued_time", timedelta(hours=1))
    )
    table = store.stored(DEDUPLICATED_READINGS).create_if_absent(
        parse_readings(bucketed_df, keys).schema, ["reading_hour"]
    )

    def append_new_readings(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read(table.partitions_matching(batch_df, keys))
        new_df = anti_join(
            parse_readings(batch_df, keys).distinct(),
            prevent_broadcast(existing_df),
            MESSAGE_KEY,
        )
        append_batch(table, new_df, batch_id)

    return store.each_batch(bucketed_df, DEDUPLICATED_READINGS, append_new_readings)


def _aggregate_field_stats(occurrences_df: DataFrame) -> DataFrame:
    return occurrences_df.groupBy("field_name", "value_kind").agg(
        F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        col("field_name").isin(*READING_COLUMNS).alias("is_declared"),
    )


def track_payload_fields(store: StreamStore, messages: DataFrame) -> StreamingQuery:
    """Track the message count and first and last seen times for each top-level JSON key and value type."""
    fields_df = filter_weather_messages(messages).select(
        "enqueued_time", inline(parse_json_members(try_decode_utf8("body")))
    )
    occurrences_df = fields_df.select(
        json_string(col("key")).alias("field_name"),
        json_type(col("value")).alias("value_kind"),
        lit(1).alias("messages"),
        col("enqueued_time").alias("first_seen"),
        col("enqueued_time").alias("last_seen"),
    )
    table = store.stored(PAYLOAD_FIELDS).create_if_absent(
        _aggregate_field_stats(occurrences_df).schema
    )

    def update_field_stats(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(table, batch_id):
            existing_df = table.read().drop("is_declared")
            table.replace(
                _aggregate_field_stats(batch_df.unionByName(existing_df)),
                notes=build_batch_metadata(batch_id),
            )

    return store.each_batch(occurrences_df, PAYLOAD_FIELDS, update_field_stats)
