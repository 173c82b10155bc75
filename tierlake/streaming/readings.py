"""Parse and validate weather messages. These functions work on both streaming and batch DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, length, when

from tierlake.functions.columns import evaluate_once, null_to_zero
from tierlake.functions.json_values import (
    parse_json_fields,
    json_int,
    json_string,
    json_text,
)
from tierlake.functions.text import try_decode_utf8

WEATHER_TOPIC = "weather"

# Uniquely identifies a broker record within its topic.
MESSAGE_KEY = ["partition_id", "sequence_number"]

# Weather payload keys, in order, mapped to their output column names.
READING_COLUMNS = {
    "temperature": "temperature",
    "humidity": "humidity",
    "windSpeed": "wind_speed",
    "windDirection": "wind_direction",
    "precipitation": "precipitation",
    "conditions": "conditions",
}
LABEL_KEYS = ("windDirection", "conditions")
MEASURE_COLUMNS = {
    key: name for key, name in READING_COLUMNS.items() if key not in LABEL_KEYS
}
MEASURES = list(MEASURE_COLUMNS.values())


def filter_weather_messages(messages: DataFrame) -> DataFrame:
    """Return the messages from the weather topic."""
    return messages.filter(col("topic") == WEATHER_TOPIC)


def filter_station_messages(messages: DataFrame) -> DataFrame:
    """Return the weather messages with a non-null publisher."""
    return filter_weather_messages(messages).filter(isnotnull("publisher"))


def _with_payload(messages: DataFrame) -> DataFrame:
    return messages.withColumn(
        "_payload",
        evaluate_once(parse_json_fields(try_decode_utf8("body"), READING_COLUMNS)),
    )


def parse_readings(
    messages: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse each message into a reading with ``passthrough_columns``, the six declared fields and ``reading_time``.

    A measure that is not a 32-bit JSON integer becomes null, and an unparseable body makes all six fields null.
    """
    fields = [
        (json_text if key in LABEL_KEYS else json_int)(col(f"_payload.{key}")).alias(
            name
        )
        for key, name in READING_COLUMNS.items()
    ]
    return _with_payload(messages).select(
        *passthrough_columns, *fields, col("enqueued_time").alias("reading_time")
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add ``reason``, the validation error (null if valid), and ``bad_field``, the first key with that error.

    The reason is the first match among 'empty', 'unreadable', 'wrong_type' and 'missing', in that order.
    """
    type_checks, missing_checks = [], []
    for key in READING_COLUMNS:
        raw_value = col(f"_payload.{key}")
        parsed_value = (json_string if key in LABEL_KEYS else json_int)(raw_value)
        type_checks.append(when(raw_value.isNotNull() & parsed_value.isNull(), key))
        missing_checks.append(when(raw_value.isNull(), key))
    reason = (
        when(null_to_zero(length("body")) == 0, "empty")
        .when(isnull("_payload"), "unreadable")
        .when(isnotnull("_wrong_type"), "wrong_type")
        .when(isnotnull("_missing"), "missing")
    )
    bad_field = when(isnotnull("_payload"), coalesce("_wrong_type", "_missing"))
    return (
        _with_payload(messages)
        .withColumns(
            {
                "_wrong_type": coalesce(*type_checks),
                "_missing": coalesce(*missing_checks),
            }
        )
        .select(*messages.columns, reason.alias("reason"), bad_field.alias("bad_field"))
    )
