"""Consume topics as text and persist metrics for running streaming queries."""

from __future__ import annotations

import re
import time
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    isnull,
    length,
    lit,
)
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import QueryProgressEvent
from pyspark.sql.types import StructType

from tierlake.functions.columns import null_to_zero
from tierlake.functions.text import try_decode_utf8
from tierlake.functions.times import floor_time, timestamp_ntz_literal
from tierlake.sources.broker import validate_topics
from tierlake.sources.small_lists import collect_bounded, create_local_df
from tierlake.streaming.store import StreamStore, StreamTable, append_batch

MESSAGES = StreamTable("bronze", "messages")
INGEST_STATISTICS = StreamTable("gold", "ingest_statistics")
STREAM_PROGRESS = StreamTable("gold", "stream_progress")

_STATISTICS_SCHEMA = """batch_id bigint, input_rows bigint, body_bytes bigint, min_fetched_time timestamp_ntz,
    min_enqueued_time timestamp_ntz, max_enqueued_time timestamp_ntz, duration_ms bigint"""
_PROGRESS_SCHEMA = "stream_id string, sink string, batch_id bigint, input_rows bigint, late_rows bigint, duration_ms bigint"
_LAG_SCHEMA = """report_time timestamp_ntz, topic string, partition_id bigint, received_rows bigint, next_offset bigint,
    lag_messages bigint, oldest_waiting_time timestamp_ntz, at_end boolean"""


def get_consumer_group_table(group: str) -> StreamTable:
    """Return the sink table for a consumer group. Distinct group names always map to distinct tables."""
    return StreamTable(
        "bronze",
        "consumed_" + re.sub(r"[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", group),
    )


def consume(
    store: StreamStore, messages: DataFrame, group: str, topics: Sequence[str]
) -> StreamingQuery:
    """Append messages from ``topics`` as text to the consumer group's table, resuming from its checkpoint.

    ``message`` is null if the body is null or not valid UTF-8.
    """
    subscribed_df = messages.filter(col("topic").isin(validate_topics(topics)))
    decoded_df = subscribed_df.select(
        "topic",
        "partition_id",
        "sequence_number",
        try_decode_utf8("body").alias("message"),
    )
    return store.append(decoded_df, get_consumer_group_table(group))


def ingest_with_statistics(store: StreamStore, messages: DataFrame) -> StreamingQuery:
    """Append messages and per-batch metrics (rows, bytes, timestamps, duration) to separate tables, exactly once."""
    messages_table = store.stored(MESSAGES).create_if_absent(messages.schema)
    stats_table = store.stored(INGEST_STATISTICS).create_if_absent(
        StructType.fromDDL(_STATISTICS_SCHEMA)
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.perf_counter()
        observation = Observation()
        observed_df = batch_df.observe(
            observation,
            count("*").alias("input_rows"),
            null_to_zero(F.sum(length("body"))).alias("body_bytes"),
            F.min("fetched_time").cast("string").alias("min_fetched_time"),
            F.min("enqueued_time").cast("string").alias("min_enqueued_time"),
            F.max("enqueued_time").cast("string").alias("max_enqueued_time"),
        )

        # Commit the metrics atomically with the messages so they survive a failure between the two writes.
        def build_commit_metadata() -> dict:
            return {
                "figures": observation.get
                | {"duration_ms": round(1000 * (time.perf_counter() - start_time))}
            }

        append_batch(messages_table, observed_df, batch_id, build_commit_metadata)
        metrics = {
            name: lit(value) for name, value in messages_table.notes["figures"].items()
        }
        stats_df = (
            create_local_df(store.spark, [(batch_id,)], "batch_id bigint")
            .withColumns(metrics)
            .filter("input_rows > 0")
        )
        append_batch(
            stats_table,
            stats_df.select(
                [stats_df[c.name].cast(c.dataType) for c in stats_table.schema]
            ),
            batch_id,
        )

    return store.each_batch(messages, MESSAGES, ingest_batch)


class ProgressRecorder(StreamingQueryListener):
    """Record each batch's input rows, duration and dropped late rows once registered with ``spark.streams``."""

    def __init__(self, store: StreamStore):
        self.table = store.stored(STREAM_PROGRESS).create_if_absent(
            StructType.fromDDL(_PROGRESS_SCHEMA)
        )

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        """Append the metrics of a non-empty batch to the progress table."""
        progress = event.progress
        late_rows = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        row = (
            str(progress.id),
            progress.sink.description,
            progress.batchId,
            progress.numInputRows,
            late_rows,
            progress.batchDuration,
        )
        if progress.numInputRows:
            self.table.refresh()
            append_batch(
                self.table,
                create_local_df(self.table.spark, [row], _PROGRESS_SCHEMA),
                self.table.version,
            )

    def onQueryStarted(self, event: object) -> None:
        """No-op: there are no metrics to record yet."""

    def onQueryTerminated(self, event: object) -> None:
        """No-op: batch metrics have already been recorded."""


def get_lag_table(group: str) -> StreamTable:
    """Return the table that stores a consumer group's offsets and lag."""
    return StreamTable("gold", f"{get_consumer_group_table(group).name}_lag")


def _build_lag_report(
    previous_df: DataFrame,
    consumed_df: DataFrame,
    broker_log: DataFrame,
    report_time: datetime,
) -> DataFrame:
    report_ts = timestamp_ntz_literal(report_time)
    partition_keys = ["topic", "partition_id"]
    received_df = consumed_df.groupBy(*partition_keys).agg(
        count("*").alias("received_rows"),
        (F.max("sequence_number") + 1).alias("reached"),
    )
    pending_df = broker_log.filter(
        (col("enqueued_time") < report_ts) & (col("fetched_time") >= report_ts)
    )
    lag_df = pending_df.groupBy(*partition_keys).agg(
        count_distinct("sequence_number").alias("lag_messages"),
        F.min("enqueued_time").alias("oldest_waiting_time"),
    )
    offsets_df = previous_df.select(*partition_keys, "next_offset").join(
        received_df, partition_keys, "full"
    )
    return offsets_df.join(lag_df, partition_keys, "full").select(
        report_ts.alias("report_time"),
        *partition_keys,
        null_to_zero("received_rows").alias("received_rows"),
        greatest("next_offset", "reached").alias("next_offset"),
        null_to_zero("lag_messages").alias("lag_messages"),
        "oldest_waiting_time",
        isnull("lag_messages").alias("at_end"),
    )


def record_lag(
    store: StreamStore,
    messages: DataFrame,
    broker_log: DataFrame,
    group: str,
    topics: Sequence[str],
    interval: timedelta,
) -> StreamingQuery:
    """Record the consumer group's offset and lag per topic partition after each ``interval`` of fetch time.

    Each batch must contain complete intervals, in order. Lag is computed from ``broker_log``, the broker's own
    message table, as the number of messages enqueued before the report time but not yet fetched.
    """
    if interval <= timedelta(0):
        raise ValueError("the interval must be positive")
    is_subscribed = col("topic").isin(validate_topics(topics))
    table = store.stored(get_lag_table(group)).create_if_absent(
        StructType.fromDDL(_LAG_SCHEMA)
    )

    def write_lag_reports(batch_df: DataFrame, batch_id: int) -> None:
        for (report_time,) in sorted(
            collect_bounded(batch_df.select("report_time").distinct(), "report times")
        ):
            history_df = table.read()
            previous_df = history_df.filter(
                col("report_time") == history_df.select(F.max("report_time")).scalar()
            )
            consumed_df = batch_df.filter(
                col("report_time") == timestamp_ntz_literal(report_time)
            )
            report_id = (report_time - datetime.min) // timedelta(microseconds=1)
            if (
                table.notes.get("batch", -1) >= report_id
                and table.notes["source_batch"] != batch_id
            ):
                raise ValueError(
                    f"messages fetched before {report_time} arrived after that report was stored"
                )
            report_df = _build_lag_report(
                previous_df, consumed_df, broker_log.filter(is_subscribed), report_time
            )
            append_batch(
                table, report_df, report_id, lambda: {"source_batch": batch_id}
            )

    bucketed_df = messages.filter(is_subscribed).withColumn(
        "report_time", floor_time("fetched_time", interval) + interval
    )
    offsets_df = bucketed_df.select(
        "topic", "partition_id", "sequence_number", "report_time"
    )
    return store.each_batch(offsets_df, get_lag_table(group), write_lag_reports)
