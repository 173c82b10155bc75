"""Tests that streams give the same results across micro-batches and restarts as in a single batch."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from tests.compare import assert_matches_sql, rows_of
from tests.odd_rows import make_extract
from tierlake.functions.times import timestamp_ntz_literal
from tierlake.queries import broker, warehouse, weather
from tierlake.queries.workspace import create_stream_store, read
from tierlake.session import scoped_settings, make_work_path
from tierlake.sources.extracts import ExtractReader
from tierlake.streaming import consumer, medallion, quality, restatement, upserts
from tierlake.streaming.consumer import consume, get_consumer_group_table
from tierlake.streaming.readings import (
    MEASURES,
    MESSAGE_KEY,
    READING_COLUMNS,
    parse_readings,
)
from tierlake.streaming.replay import MessageReplay
from tierlake.streaming.store import StreamStore

# This hour falls in a daylight saving gap in the session time zone.
START_TIME = datetime(2024, 3, 10, 2)


@pytest.fixture
def messages(spark, odd_data):
    return read(spark, odd_data, "hub_messages")


def make_replay(df, delivery_id) -> MessageReplay:
    return MessageReplay(
        df, delivery_id.cast("int"), make_work_path(df.sparkSession, "replay")
    )


def run_in_two_halves(df, start_query, injected_failure) -> None:
    """Stream alternating rows in two batches, so duplicates and corrections arrive separately and out of order."""
    replay = make_replay(df, monotonically_increasing_id() % 2)
    replay.release(0)
    start_query(replay.stream())
    replay.release(1)
    with injected_failure:
        start_query(replay.stream())
    start_query(replay.stream())


def make_synthetic_feed(spark, minutes_per_delivery) -> MessageReplay:
    """Build a replay of synthetic readings whose temperature equals their minute offset from START_TIME."""
    rows = [
        {
            "topic": "weather",
            "publisher": "station",
            "partition_id": delivery_id,
            "enqueued_time": START_TIME + timedelta(minutes=minute),
            "fetched_time": START_TIME,
            "body": b'{"temperature": %d}' % minute,
        }
        for delivery_id, minutes in enumerate(minutes_per_delivery)
        for minute in minutes
    ]
    return make_replay(make_extract(spark, "hub_messages", rows), col("partition_id"))


def collect_gold_metrics(store) -> Counter:
    return rows_of(
        store.read(medallion.GOLD).select("window_start", "readings", "temperature")
    )


def test_open_window_completes_after_restart(spark, store):
    feed = make_synthetic_feed(spark, [[0, 1, 6, 10], [8, 15]])
    for delivery_id in range(3):
        feed.release(delivery_id)
        medallion.run_medallion(store, feed.stream())
    assert collect_gold_metrics(store) == Counter(
        [(START_TIME, 2, 0.5), (START_TIME + timedelta(minutes=5), 2, 7.0)]
    )


def test_writes_tables_and_checkpoints_under_relative_root_with_space(spark, tmp_path):
    root = tmp_path / "our streams"
    feed = make_synthetic_feed(spark, [[0, 10]])
    store = StreamStore(spark, os.path.relpath(root), prefix="relative_")
    feed.release(0)
    medallion.run_medallion(store, feed.stream())
    assert sorted(os.listdir(root)) == ["bronze", "checkpoints", "gold", "silver"]
    assert collect_gold_metrics(store) == Counter([(START_TIME, 1, 0.0)])


def test_medallion_queries_run_concurrently(spark):
    store = create_stream_store(spark, live=True)
    feed = make_synthetic_feed(spark, [[0, 1, 10]])
    queries = medallion.run_medallion(store, feed.stream())
    feed.release(0)
    for query in queries:
        query.processAllAvailable()
        query.stop()
    assert collect_gold_metrics(store) == Counter([(START_TIME, 2, 0.5)])


def test_drops_and_counts_late_readings_and_evicts_closed_windows(spark):
    store = create_stream_store(spark, live=True)
    feed = make_synthetic_feed(spark, [[0, 11], [2, 9, 30]])
    recorder = consumer.ProgressRecorder(store)
    spark.streams.addListener(recorder)
    query = medallion.summarise_gold(store, parse_readings(feed.stream()))
    feed.feed(query)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    spark.streams.removeListener(recorder)
    expected = [
        (START_TIME + timedelta(minutes=start), 1, mean)
        for start, mean in ((0, 0), (5, 9), (10, 11))
    ]
    assert collect_gold_metrics(store) == Counter(expected)
    assert rows_of(recorder.table.read().select("input_rows", "late_rows")) == Counter(
        [(2, 0), (3, 1)]
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


@pytest.mark.parametrize(
    ("start", "table", "sql"),
    [
        (
            medallion.summarise_station_hours,
            medallion.STATION_HOURS,
            weather.STATION_HOURS_SQL,
        ),
        (
            medallion.track_station_sessions,
            medallion.STATION_SESSIONS,
            weather.STATION_SESSIONS_SQL,
        ),
    ],
    ids=["hours", "sessions"],
)
def test_station_window_state_survives_restart(
    store, messages, odd_data, start, table, sql
):
    replay = make_replay(
        messages, col("enqueued_time") >= timestamp_ntz_literal(START_TIME)
    )
    for delivery_id in replay.deliveries:
        replay.release(delivery_id)
        start(store, replay.stream())
    assert_matches_sql(store.read(table), sql, odd_data)


def test_session_window_spans_exact_thirty_minute_gap_and_closes_at_watermark(
    spark, store
):
    feed = make_synthetic_feed(spark, [[30, 0, 30, 61, 96]])
    feed.release(0)
    medallion.track_station_sessions(store, feed.stream())
    boundaries = [START_TIME + timedelta(minutes=minute) for minute in (0, 60, 61, 91)]
    expected = [("station", *boundaries[:2], 3), ("station", *boundaries[2:], 1)]
    assert rows_of(store.read(medallion.STATION_SESSIONS)) == Counter(expected)


def test_routes_each_message_to_quarantine_or_clean_table(
    store, messages, odd_data, outage
):
    run_in_two_halves(
        messages,
        lambda stream: quality.divert_faulty(store, stream),
        outage(quality.CLEAN.name),
    )
    quarantine_df = store.stored(quality.QUARANTINE).read()
    errors_df = quarantine_df.select(
        *MESSAGE_KEY, "enqueued_time", "reason", "bad_field"
    )
    assert_matches_sql(errors_df, weather.INVALID_MESSAGES_SQL, odd_data)
    combined_df = (
        store.stored(quality.CLEAN)
        .read()
        .union(quarantine_df.drop("reason", "bad_field"))
    )
    assert_matches_sql(combined_df, weather.WEATHER_MESSAGES_SQL, odd_data)


def test_deduplicates_across_batches(store, messages, odd_data, outage):
    table = quality.DEDUPLICATED_READINGS
    run_in_two_halves(
        messages,
        lambda stream: quality.drop_redeliveries(store, stream),
        outage(table.name),
    )
    readings_df = (
        store.stored(table).read().select(*MESSAGE_KEY, "reading_time", *MEASURES)
    )
    assert_matches_sql(readings_df, weather.DISTINCT_READINGS_SQL, odd_data)


def test_payload_totals_accumulate_across_batches(store, messages, odd_data, outage):
    table = quality.PAYLOAD_FIELDS
    run_in_two_halves(
        messages,
        lambda stream: quality.track_payload_fields(store, stream),
        outage(table.name),
    )
    assert_matches_sql(store.stored(table).read(), weather.PAYLOAD_FIELDS_SQL, odd_data)


def test_older_reading_does_not_overwrite_newer_reading(
    store, messages, odd_data, outage
):
    table = upserts.LATEST_READINGS
    run_in_two_halves(
        messages,
        lambda stream: upserts.keep_latest_readings(store, stream),
        outage(table.name),
    )
    latest_df = (
        store.stored(table)
        .read()
        .select("publisher", "reading_time", *READING_COLUMNS.values())
    )
    assert_matches_sql(latest_df, weather.LATEST_READINGS_SQL, odd_data)


def test_invoice_corrections_replace_original_amounts_in_daily_sales(
    spark, store, odd_data, outage
):
    invoices, dates = (
        read(spark, odd_data, name) for name in ("invoice_detail", "date_dim")
    )
    table = upserts.DAILY_SALES
    run_in_two_halves(
        invoices,
        lambda stream: upserts.upsert_daily_sales(store, stream, dates),
        outage(table.name),
    )
    assert_matches_sql(store.stored(table).read(), warehouse.DAILY_SALES_SQL, odd_data)


def test_daily_sales_upsert_preserves_days_not_in_batch(spark, store, odd_data):
    replay = make_replay(
        read(spark, odd_data, "invoice_detail"), coalesce(col("dt_sid") % 2, lit(0))
    )
    for delivery_id in replay.deliveries:
        replay.release(delivery_id)
        upserts.upsert_daily_sales(
            store, replay.stream(), read(spark, odd_data, "date_dim")
        )
    assert_matches_sql(
        store.stored(upserts.DAILY_SALES).read(), warehouse.DAILY_SALES_SQL, odd_data
    )


def test_each_consumer_group_resumes_from_its_own_offset(store, messages, odd_data):
    replay = make_replay(messages, col("sequence_number") % 2)
    for delivery_id, groups in enumerate(
        [["night-shift"], ["night-shift", "Night_shift"]]
    ):
        replay.release(delivery_id)
        for group in groups:
            consume(store, replay.stream(), group, ["weather", "heartbeat"])
    for group in groups:
        assert_matches_sql(
            store.read(get_consumer_group_table(group)),
            broker.CONSUMED_MESSAGES_SQL,
            odd_data,
        )


@pytest.mark.parametrize("topics", [[], "weather"])
def test_consume_requires_non_empty_topic_list(store, messages, topics):
    with pytest.raises(ValueError, match="at least one topic"):
        consume(store, messages, "group", topics)


def test_batch_size_limit_does_not_change_results(
    spark, store, messages, odd_data, tmp_path
):
    messages.repartition(3).write.parquet(str(tmp_path / "hub_messages.parquet"))
    stream = ExtractReader(spark, str(tmp_path)).stream("hub_messages", batch_bytes=1)
    queries = [
        *medallion.run_medallion(store, stream, batch_bytes=1)[:2],
        quality.divert_faulty(store, stream),
    ]
    assert [query.lastProgress.batchId for query in queries] == [2, 2, 2]
    assert_matches_sql(
        store.read(medallion.SILVER), weather.PARSED_READINGS_SQL, odd_data
    )
    assert_matches_sql(
        store.read(medallion.GOLD).drop("readings"),
        weather.WINDOW_AVERAGES_SQL,
        odd_data,
    )
    errors_df = (
        store.stored(quality.QUARANTINE)
        .read()
        .select(*MESSAGE_KEY, "enqueued_time", "reason", "bad_field")
    )
    assert_matches_sql(errors_df, weather.INVALID_MESSAGES_SQL, odd_data)


def test_batch_statistics_survive_restart_and_are_compacted(
    spark, store, outage, monkeypatch
):
    monkeypatch.setattr("tierlake.streaming.store._MERGED_AT_ONCE", 2)
    feed = make_synthetic_feed(spark, [range(size) for size in range(1, 6)])
    with scoped_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "3"}):
        for delivery_id in feed.deliveries:
            feed.release(delivery_id)
            if delivery_id == 2:
                with outage(consumer.INGEST_STATISTICS.name):
                    consumer.ingest_with_statistics(store, feed.stream())
            consumer.ingest_with_statistics(store, feed.stream())
    stats_df = store.stored(consumer.INGEST_STATISTICS).read()
    assert rows_of(stats_df.select("batch_id", "input_rows")) == Counter(
        enumerate(range(1, 6))
    )
    assert (
        len(stats_df.inputFiles()) == 2
        and store.stored(consumer.MESSAGES).read().count() == 15
    )


def test_lag_reports_are_written_exactly_once_across_restart(
    spark, store, messages, odd_data, outage
):
    def run_lag_job(interval: timedelta) -> None:
        consumer.record_lag(
            store,
            weather.read_message_stream(spark, odd_data),
            messages,
            "g",
            topics,
            interval,
        )

    topics = ["weather", "heartbeat"]
    table = consumer.get_lag_table("g")
    with pytest.raises(ValueError, match="positive"):
        run_lag_job(timedelta(0))
    with outage(table.name, after_writes=3):
        run_lag_job(weather.REPLAY_INTERVAL)
    run_lag_job(weather.REPLAY_INTERVAL)
    assert_matches_sql(store.stored(table).read(), broker.CONSUMER_LAG_SQL, odd_data)


def test_gold_restatement_includes_late_readings_and_is_idempotent(
    store, messages, odd_data
):
    bronze_df = messages.filter("topic = 'weather'")
    gold_table = store.stored(restatement.RESTATED_GOLD)
    restatement.append_new_windows(
        gold_table, restatement.aggregate_on_time_windows(bronze_df)
    )
    restatement.restate_gold(bronze_df, gold_table)
    files_before = gold_table.read().inputFiles()
    restatement.restate_gold(bronze_df, gold_table)
    assert gold_table.read().inputFiles() == files_before
    assert_matches_sql(
        gold_table.read().drop("readings", "window_day"),
        weather.WINDOW_AVERAGES_SQL,
        odd_data,
    )
