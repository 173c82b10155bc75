"""Message broker queries: consuming, publishing, and offset and progress reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from tierlake.functions.times import floor_time, run_hour
from tierlake.plans.feed import summarize_partition_offsets
from tierlake.queries.weather import (
    REPLAY_INTERVAL,
    read_message_stream,
    replay_by_fetch_time,
)
from tierlake.queries.workspace import create_lakehouse, create_stream_store, read
from tierlake.sources.broker import FolderBroker, records_to_rows
from tierlake.streaming import consumer


def topic_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the weather and heartbeat topics from the earliest offset, decoding each message as text."""
    store = create_stream_store(spark)
    group_id = "monitor"
    consumer.consume(
        store, read_message_stream(spark, data_dir), group_id, ["weather", "heartbeat"]
    )
    return store.read(consumer.get_consumer_group_table(group_id))


CONSUMED_MESSAGES_SQL = """
    SELECT topic, partition_id, sequence_number, try(decode(body)) AS message
    FROM hub_messages WHERE topic IN ('weather', 'heartbeat')"""


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every invoice line to a topic, then read the topic back with each message's partition and offset."""
    invoices = read(spark, data_dir, "invoice_detail")
    broker = FolderBroker(create_lakehouse(spark))
    broker.publish(invoices, "invoices")
    return records_to_rows(broker.records("invoices"), invoices.schema)


# Excludes the partition and offset columns.
PUBLISHED_LINES_SQL = "SELECT 'invoices' AS topic, * FROM invoice_detail"


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all topics into a running ingest stream and report its metrics for each delivered batch."""
    store = create_stream_store(spark, live=True)
    replay = replay_by_fetch_time(read(spark, data_dir, "hub_messages"))
    replay.feed(consumer.ingest_with_statistics(store, replay.stream()))
    delivery_window = Window.orderBy("delivery_start")
    return (
        store.stored(consumer.INGEST_STATISTICS)
        .read()
        .withColumn("delivery_start", floor_time("min_fetched_time", REPLAY_INTERVAL))
        .select(
            row_number().over(delivery_window).alias("delivery_number"),
            "delivery_start",
            "input_rows",
            F.sum("input_rows").over(delivery_window).alias("total_rows"),
            "body_bytes",
            "min_enqueued_time",
            "max_enqueued_time",
            "duration_ms",
        )
    )


# Excludes the measured duration.
DELIVERY_FIGURES_SQL = """
    SELECT row_number() OVER (ORDER BY delivery_start)::INTEGER AS delivery_number, delivery_start,
           count(*) AS input_rows, (sum(count(*)) OVER (ORDER BY delivery_start))::BIGINT AS total_rows,
           coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes,
           min(enqueued_time) AS min_enqueued_time, max(enqueued_time) AS max_enqueued_time
    FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, fetched_time) AS delivery_start FROM hub_messages)
    GROUP BY delivery_start"""


def consumer_lag_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay two topics to a consumer group and return its offset and lag per partition at six-hour intervals."""
    messages = read(spark, data_dir, "hub_messages")
    store = create_stream_store(spark, live=True)
    group_id = "monitor"
    replay = replay_by_fetch_time(messages.drop("body"))
    replay.feed(
        consumer.record_lag(
            store,
            replay.stream(),
            messages,
            group_id,
            ["weather", "heartbeat"],
            REPLAY_INTERVAL,
        )
    )
    return store.stored(consumer.get_lag_table(group_id)).read()


CONSUMER_LAG_SQL = """
    WITH messages AS (
        SELECT *, time_bucket(INTERVAL 6 HOUR, fetched_time) + INTERVAL 6 HOUR AS delivered_by
        FROM hub_messages WHERE topic IN ('weather', 'heartbeat'))
    SELECT report_time, topic, partition_id, count(*) FILTER (delivered_by = report_time) AS received_rows,
           max(sequence_number) FILTER (fetched_time < report_time) + 1 AS next_offset,
           count(DISTINCT sequence_number) FILTER (fetched_time >= report_time) AS lag_messages,
           min(enqueued_time) FILTER (fetched_time >= report_time) AS oldest_waiting_time, lag_messages = 0 AS at_end
    FROM (SELECT DISTINCT delivered_by AS report_time FROM messages)
    JOIN messages ON least(enqueued_time, fetched_time) < report_time
    GROUP BY report_time, topic, partition_id"""


def partition_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic partition's end offset, missing and redelivered message counts, and maximum lag."""
    return summarize_partition_offsets(read(spark, data_dir, "hub_messages"))


PARTITION_OFFSETS_SQL = """
    SELECT topic, partition_id, min(sequence_number) AS first_offset, max(sequence_number) + 1 AS end_offset,
           count(DISTINCT sequence_number) AS messages, count(*) - messages AS redelivered,
           end_offset - first_offset - messages AS missing,
           max(epoch_us(fetched_time) - epoch_us(enqueued_time)) AS max_lag_us
    FROM hub_messages GROUP BY topic, partition_id"""


def run_hour_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``run_ts`` to each message: its event time in Chicago local time, rounded to the nearest hour."""
    messages = read(spark, data_dir, "hub_messages").select(
        "topic", "partition_id", "sequence_number", "enqueued_time"
    )
    return messages.withColumn("run_ts", run_hour("enqueued_time"))


RUN_HOURS_SQL = """
    SELECT topic, partition_id, sequence_number, enqueued_time, date_trunc('hour', local + INTERVAL 30 MINUTE) AS run_ts
    FROM (SELECT *, timezone('America/Chicago', timezone('UTC', enqueued_time)) AS local FROM hub_messages)"""
