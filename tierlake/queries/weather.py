"""Streaming pipelines, reports and the conditions classifier for the weather feed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, when

from tierlake.functions.times import epoch_micros, timestamp_ntz_literal
from tierlake.plans.conditions import backtest_conditions
from tierlake.plans.feed import hourly_quantiles, measure_lateness
from tierlake.queries.sql_parts import max_row_per_key_sql, not_null_sql
from tierlake.queries.workspace import create_stream_store, read
from tierlake.session import make_work_path
from tierlake.sources.extracts import ExtractReader
from tierlake.sources.small_lists import create_local_df
from tierlake.streaming import medallion, quality, restatement, upserts
from tierlake.streaming.readings import (
    MEASURES,
    READING_COLUMNS,
    parse_readings,
    filter_weather_messages,
)
from tierlake.streaming.replay import MessageReplay
from tierlake.streaming.store import BATCH_BYTES

SECOND_DAY = datetime(2024, 3, 10)
REPLAY_INTERVAL = timedelta(hours=6)


def read_message_stream(
    spark: SparkSession, data_dir: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream the archived broker messages. Watermarked stages need a single batch, so pass ``batch_bytes=None``."""
    return ExtractReader(spark, data_dir).stream("hub_messages", batch_bytes)


def replay_by_fetch_time(messages_df: DataFrame) -> MessageReplay:
    """Build a replay that delivers one batch of messages per six hours of fetch time."""
    batch_id = floor(
        epoch_micros("fetched_time") / (REPLAY_INTERVAL // timedelta(microseconds=1))
    )
    return MessageReplay(
        messages_df, batch_id, make_work_path(messages_df.sparkSession, "replay")
    )


def _read_weather_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_weather_messages(read(spark, data_dir, "hub_messages"))


def _measure_sql(key: str) -> str:
    return f"if(json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT'), TRY_CAST(doc ->> '$.{key}' AS INTEGER), NULL)"


_DOCUMENTS = """(
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END AS doc
    FROM (SELECT *, try(decode(body)) AS text FROM hub_messages WHERE topic = 'weather'))"""
_READINGS = f"""(
    SELECT *, {_measure_sql("temperature")} AS temperature, {_measure_sql("humidity")} AS humidity,
           {_measure_sql("windSpeed")} AS wind_speed, doc ->> '$.windDirection' AS wind_direction,
           {_measure_sql("precipitation")} AS precipitation, doc ->> '$.conditions' AS conditions,
           enqueued_time AS reading_time, time_bucket(INTERVAL 5 MINUTE, enqueued_time) AS window_start,
           window_start + INTERVAL 5 MINUTE AS window_end
    FROM {_DOCUMENTS})"""
_MEASURE_AVERAGES = ", ".join(f"avg({name}) AS {name}" for name in MEASURES)
_FIELDS = ", ".join(READING_COLUMNS.values())
_FINAL_WATERMARK = "(SELECT max(enqueued_time) - INTERVAL 5 MINUTE FROM readings)"


def weather_medallion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages through bronze, silver and gold, and return the finalized five-minute averages."""
    store = create_stream_store(spark)
    medallion.run_medallion(store, read_message_stream(spark, data_dir))
    return store.read(medallion.GOLD).drop("readings")


WINDOW_AVERAGES_SQL = f"""
    WITH readings AS {_READINGS}
    SELECT window_start, window_end, {_MEASURE_AVERAGES} FROM readings WHERE window_end <= {_FINAL_WATERMARK} GROUP BY ALL"""


def weather_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw weather messages unchanged, and return the bronze table."""
    store = create_stream_store(spark)
    medallion.ingest_bronze(store, read_message_stream(spark, data_dir))
    return store.read(medallion.BRONZE)


WEATHER_MESSAGES_SQL = "SELECT * FROM hub_messages WHERE topic = 'weather'"


def weather_silver_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bronze stream into typed readings, and return the silver table."""
    store = create_stream_store(spark)
    medallion.ingest_bronze(store, read_message_stream(spark, data_dir))
    medallion.parse_silver(store)
    return store.read(medallion.SILVER)


PARSED_READINGS_SQL = f"SELECT {_FIELDS}, reading_time FROM {_READINGS}"


def weather_gold_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed in fetch order so that the watermark drops late readings, and return the gold table."""
    store = create_stream_store(spark, live=True)
    replay = replay_by_fetch_time(_read_weather_messages(spark, data_dir))
    replay.feed(medallion.summarise_gold(store, parse_readings(replay.stream())))
    return store.read(medallion.GOLD)


ON_TIME_WINDOW_AVERAGES_SQL = f"""
    WITH readings AS (SELECT *, time_bucket(INTERVAL 6 HOUR, fetched_time) AS delivery FROM {_READINGS}),
    watermarks AS (
        SELECT delivery, max(max(enqueued_time)) OVER earlier - INTERVAL 5 MINUTE AS watermark
        FROM readings GROUP BY delivery
        WINDOW earlier AS (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT window_start, window_end, count(*) AS readings, {_MEASURE_AVERAGES}
    FROM readings JOIN watermarks USING (delivery)
    WHERE (watermark IS NULL OR watermark < window_end) AND window_end <= {_FINAL_WATERMARK}
    GROUP BY ALL"""


def weather_gold_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold without the late readings, restate it from bronze, and return the corrected windows."""
    store = create_stream_store(spark)
    medallion.ingest_bronze(store, read_message_stream(spark, data_dir))
    bronze_df = store.read(medallion.BRONZE)
    gold_table = store.stored(restatement.RESTATED_GOLD)
    restatement.append_new_windows(
        gold_table, restatement.aggregate_on_time_windows(bronze_df)
    )
    return restatement.restate_gold(bronze_df, gold_table)


RESTATED_WINDOWS_SQL = f"""
    WITH readings AS (SELECT *, fetched_time >= window_end + INTERVAL 5 MINUTE AS is_late FROM {_READINGS})
    SELECT window_start, window_end, count(*) AS readings, count(*) FILTER (is_late) AS late_readings,
           {", ".join(f"avg({name}) FILTER (NOT is_late) AS old_{name}" for name in MEASURES)}, {_MEASURE_AVERAGES}
    FROM readings WHERE window_end <= {_FINAL_WATERMARK} GROUP BY ALL HAVING late_readings > 0"""


def weather_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per layer after each of three runs: the first day, the remaining data, and no new data."""
    arrival_run = when(
        col("enqueued_time") < timestamp_ntz_literal(SECOND_DAY), 1
    ).otherwise(2)
    store = create_stream_store(spark)
    replay = MessageReplay(
        _read_weather_messages(spark, data_dir),
        arrival_run,
        make_work_path(spark, "replay"),
    )
    report_rows, previous_counts = [], {}
    for run_number in (1, 2, 3):
        replay.release(run_number)
        medallion.run_medallion(store, replay.stream())
        for table in (medallion.BRONZE, medallion.SILVER, medallion.GOLD):
            row_count = store.read(table).count()
            report_rows.append(
                (
                    run_number,
                    table.layer,
                    row_count,
                    row_count - previous_counts.get(table, 0),
                )
            )
            previous_counts[table] = row_count
    return create_local_df(
        spark,
        report_rows,
        "run_number int, layer string, row_count bigint, rows_added bigint",
    )


LAYER_ROW_COUNTS_PER_RUN_SQL = f"""
    WITH runs AS (SELECT unnest([1, 2, 3]) AS run_number),
    offered AS (
        SELECT run_number, window_end,
               max(enqueued_time) OVER (PARTITION BY run_number) - INTERVAL 5 MINUTE AS watermark
        FROM runs LEFT JOIN {_READINGS} ON run_number > 1 OR enqueued_time < TIMESTAMP '2024-03-10'),
    sizes AS (
        SELECT run_number, count(window_end) AS bronze, count(window_end) AS silver,
               count(DISTINCT window_end) FILTER (WHERE window_end <= watermark) AS gold
        FROM offered GROUP BY run_number)
    SELECT *, row_count - lag(row_count, 1, 0) OVER (PARTITION BY layer ORDER BY run_number) AS rows_added
    FROM (UNPIVOT sizes ON bronze, silver, gold INTO NAME layer VALUE row_count)"""


def weather_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the stream to clean and quarantine tables, and return the reason each invalid message was rejected."""
    store = create_stream_store(spark)
    quality.divert_faulty(store, read_message_stream(spark, data_dir))
    quarantined_df = store.stored(quality.QUARANTINE).read()
    return quarantined_df.select(
        "partition_id", "sequence_number", "enqueued_time", "reason", "bad_field"
    )


def _first_invalid_field_sql(predicate: str) -> str:
    cases = (
        f"WHEN {predicate.format(key=key, name=name)} THEN '{key}'"
        for key, name in READING_COLUMNS.items()
    )
    return f"CASE {' '.join(cases)} END"


_WRONG_TYPE = """json_type(doc, '$.{key}') <> 'NULL' AND
    if('{key}' IN ('windDirection', 'conditions'), json_type(doc, '$.{key}') <> 'VARCHAR', {name} IS NULL)"""
_MISSING = "coalesce(json_type(doc, '$.{key}'), 'NULL') = 'NULL'"
INVALID_MESSAGES_SQL = f"""
    SELECT partition_id, sequence_number, enqueued_time,
           CASE WHEN coalesce(octet_length(body), 0) = 0 THEN 'empty' WHEN doc IS NULL THEN 'unreadable'
                WHEN wrong IS NOT NULL THEN 'wrong_type' ELSE 'missing' END AS reason,
           CASE WHEN doc IS NOT NULL THEN coalesce(wrong, missing) END AS bad_field
    FROM (SELECT *, {_first_invalid_field_sql(_WRONG_TYPE)} AS wrong, {_first_invalid_field_sql(_MISSING)} AS missing FROM {_READINGS})
    WHERE coalesce(wrong, missing) IS NOT NULL"""


def weather_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into a silver table, deduplicating redelivered broker records."""
    store = create_stream_store(spark)
    quality.drop_redeliveries(store, read_message_stream(spark, data_dir))
    readings_df = store.stored(quality.DEDUPLICATED_READINGS).read()
    return readings_df.select(
        "partition_id", "sequence_number", "reading_time", *MEASURES
    )


DISTINCT_READINGS_SQL = f"""
    SELECT DISTINCT partition_id, sequence_number, reading_time, {", ".join(MEASURES)} FROM {_READINGS}"""


def weather_sliding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream by station over one-hour windows that slide every fifteen minutes."""
    store = create_stream_store(spark)
    medallion.summarise_station_hours(
        store, read_message_stream(spark, data_dir, batch_bytes=None)
    )
    return store.read(medallion.STATION_HOURS)


STATION_HOURS_SQL = f"""
    WITH readings AS (
        SELECT * EXCLUDE (window_start, window_end), unnest([0, 15, 30, 45]) AS back
        FROM {_READINGS} WHERE publisher IS NOT NULL),
    windows AS (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, enqueued_time) - to_minutes(back) AS window_start,
               window_start + INTERVAL 1 HOUR AS window_end
        FROM readings)
    SELECT publisher, window_start, window_end, count(*) AS readings, avg(temperature) AS avg_temperature,
           max(wind_speed) AS max_wind_speed, sum(precipitation)::BIGINT AS sum_precipitation
    FROM windows WHERE window_end <= {_FINAL_WATERMARK} GROUP BY ALL"""


def weather_publisher_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stream into session windows per station. Gaps between sessions indicate outages."""
    store = create_stream_store(spark)
    medallion.track_station_sessions(
        store, read_message_stream(spark, data_dir, batch_bytes=None)
    )
    return store.read(medallion.STATION_SESSIONS)


STATION_SESSIONS_SQL = f"""
    WITH readings AS (
        SELECT publisher, enqueued_time,
               enqueued_time > lag(enqueued_time) OVER (PARTITION BY publisher ORDER BY enqueued_time)
                               + INTERVAL 30 MINUTE AS follows_gap
        FROM hub_messages WHERE topic = 'weather' AND publisher IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (WHERE follows_gap) OVER (PARTITION BY publisher ORDER BY enqueued_time) AS session
        FROM readings)
    SELECT publisher, min(enqueued_time) AS session_start, max(enqueued_time) + INTERVAL 30 MINUTE AS session_end,
           count(*) AS messages
    FROM numbered GROUP BY publisher, session HAVING session_end <= {_FINAL_WATERMARK}"""


def weather_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream into a dashboard table with each station's latest reading."""
    store = create_stream_store(spark)
    upserts.keep_latest_readings(store, read_message_stream(spark, data_dir))
    latest_df = store.stored(upserts.LATEST_READINGS).read()
    return latest_df.select("publisher", "reading_time", *READING_COLUMNS.values())


_HAS_ANY_VALUE = " OR ".join(f"{name} IS NOT NULL" for name in READING_COLUMNS.values())
_VALID_READINGS = f"{_READINGS} WHERE publisher IS NOT NULL AND ({_HAS_ANY_VALUE})"
_LATEST = max_row_per_key_sql(
    _VALID_READINGS, "publisher", "reading_time, partition_id, sequence_number"
)
LATEST_READINGS_SQL = f"SELECT publisher, reading_time, {_FIELDS} FROM {_LATEST}"


def weather_payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track schema drift by counting the field names and value types observed in the streamed payloads."""
    store = create_stream_store(spark)
    quality.track_payload_fields(store, read_message_stream(spark, data_dir))
    return store.stored(quality.PAYLOAD_FIELDS).read()


PAYLOAD_FIELDS_SQL = f"""
    SELECT member.key AS field_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(member.type)
                WHEN regexp_full_match(member.value::VARCHAR, '-?[0-9]+') THEN 'integer'
                ELSE 'fraction' END AS value_kind,
           count(*) AS messages, min(enqueued_time) AS first_seen, max(enqueued_time) AS last_seen,
           field_name IN {tuple(READING_COLUMNS)} AS is_declared
    FROM {_DOCUMENTS}, json_each(doc) AS member GROUP BY field_name, value_kind"""


def weather_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per partition that would be late or dropped under each of four watermark delays."""
    return measure_lateness(_read_weather_messages(spark, data_dir), [5, 15, 60, 360])


LATENESS_SQL = """
    WITH fronted AS (
        SELECT *, max(enqueued_time) OVER earlier AS front FROM hub_messages WHERE topic = 'weather'
        WINDOW earlier AS (ORDER BY fetched_time GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT partition_id, delay_minutes, count(*) AS messages,
           count(*) FILTER (WHERE enqueued_time < front - to_minutes(delay_minutes)) AS late_messages,
           count(*) FILTER (WHERE time_bucket(INTERVAL 5 MINUTE, enqueued_time) + INTERVAL 5 MINUTE
                                  <= front - to_minutes(delay_minutes)) AS lost_messages
    FROM (SELECT *, unnest([5, 15, 60, 360]) AS delay_minutes FROM fronted) GROUP BY ALL"""


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's hourly median and tail quantiles, which are more robust to outliers than averages."""
    return hourly_quantiles(_read_weather_messages(spark, data_dir))


# Input values for the quantile estimates, sorted in ascending order.
HOURLY_VALUES_SQL = f"""
    SELECT date_trunc('hour', enqueued_time) AS hour_start, measure_name, list(value ORDER BY value) AS ascending
    FROM (UNPIVOT (SELECT enqueued_time, temperature, humidity, wind_speed AS windSpeed, precipitation FROM {_READINGS})
          ON COLUMNS(* EXCLUDE (enqueued_time)) INTO NAME measure_name VALUE value)
    GROUP BY hour_start, measure_name"""


def weather_conditions_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a conditions classifier on the first day's measures, and predict labels for later messages."""
    return backtest_conditions(_read_weather_messages(spark, data_dir), SECOND_DAY)


# Readings used for training or scoring, excluding the prediction.
LABELLED_READINGS_SQL = f"""
    SELECT DISTINCT partition_id, sequence_number, nullif(lower(trim(conditions, ' ')), '') AS sent_label,
           enqueued_time < TIMESTAMP '{SECOND_DAY}' AS is_training
    FROM {_READINGS} WHERE {not_null_sql(", ".join(MEASURES))}"""
