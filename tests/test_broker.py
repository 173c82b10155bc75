"""Tests for topic publishing and Kafka broker configuration."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.compare import assert_matches_sql, rows_of
from tierlake.queries.broker import PUBLISHED_LINES_SQL, topic_publish
from tierlake.sources.broker import (
    DeliveryError,
    FolderBroker,
    KafkaBroker,
    kafka_records_to_messages,
    generate_test_records,
    records_to_rows,
)
from tierlake.sources.schemas import SCHEMAS
from tierlake.sources.small_lists import create_local_df


def assert_offsets_have_no_gap_or_repeat(records_df) -> None:
    offsets_by_partition = defaultdict(list)
    for partition, offset in records_df.select(
        "partition_id", "record_offset"
    ).collect():
        offsets_by_partition[partition].append(offset)
    assert len(offsets_by_partition) > 1 and all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def test_invoice_lines_round_trip_through_topic(spark, odd_data):
    report_df = topic_publish(spark, odd_data)
    assert_matches_sql(
        report_df.drop("partition_id", "record_offset"), PUBLISHED_LINES_SQL, odd_data
    )
    assert_offsets_have_no_gap_or_repeat(report_df)


def test_edge_case_values_round_trip_and_offsets_continue_across_publishes(spark, lake):
    rows = [
        ("", Decimal("-0.10"), datetime(2024, 3, 10, 2, 30, 0, 1)),
        (' "é"\\\r\n\0😀', Decimal("9999999999.99"), datetime(1, 1, 1)),
        (None, None, None),
    ]
    df = create_local_df(
        spark, rows, "note string, sum decimal(12,2), at timestamp_ntz"
    )
    broker = FolderBroker(lake, 3)
    for _ in range(2):
        broker.publish(df.coalesce(1), "notes")
    records_df = broker.records("notes")
    assert rows_of(
        records_to_rows(records_df, df.schema).select(*df.columns)
    ) == Counter(rows * 2)
    assert_offsets_have_no_gap_or_repeat(records_df)


def test_probe_messages_have_null_keys_and_numeric_values(spark, lake):
    FolderBroker(lake).send(generate_test_records(spark), "probe")
    expected = Counter((None, str(number).encode()) for number in range(100))
    assert (
        rows_of(FolderBroker(lake).records("probe").select("key", "value")) == expected
    )


def test_failed_publish_raises_and_writes_no_records(spark, lake):
    failing_df = spark.range(10).select(
        when(col("id") == 9, raise_error("no space")).otherwise("x").alias("note")
    )
    with pytest.raises(DeliveryError, match="notes"):
        FolderBroker(lake).publish(failing_df, "notes")
    assert FolderBroker(lake).records("notes").isEmpty()


def test_subscription_uses_earliest_offsets_and_sasl_ssl():
    # Dummy broker address and credentials.
    broker = KafkaBroker("broker.example:9093", "reader", 'pass"word')
    options = broker.subscription_options("monitor", ["weather", "heartbeat"])
    assert (options["subscribe"], options["startingOffsets"]) == (
        "weather,heartbeat",
        "earliest",
    )
    assert (options["kafka.group.id"], options["kafka.security.protocol"]) == (
        "monitor",
        "SASL_SSL",
    )
    assert options["kafka.sasl.jaas.config"].endswith(
        r'username="reader" password="pass\"word";'
    )
    assert "pass" not in repr(broker)
    assert (
        "kafka.security.protocol"
        not in KafkaBroker("broker.example:9092").connection_options()
    )


def test_kafka_records_convert_to_archived_message_schema(spark):
    records_df = spark.sql(
        """SELECT binary('station') AS key, binary('{}') AS value, 'weather' AS topic, 3 AS partition, 17L AS offset,
                  TIMESTAMP '2024-03-10 02:30:00Z' AS timestamp"""
    )
    messages_df = kafka_records_to_messages(records_df)
    assert (
        messages_df.dtypes == create_local_df(spark, [], SCHEMAS["hub_messages"]).dtypes
    )
    expected = (17, "weather", 3, datetime(2024, 3, 10, 2, 30), "station", b"{}")
    assert rows_of(messages_df.drop("fetched_time")) == Counter([expected])
