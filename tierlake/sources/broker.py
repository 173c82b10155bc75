"""Message brokers: Kafka-compatible endpoints and a file-backed substitute."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    from_json,
    get,
    lit,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tierlake.functions.columns import row_index_in_partition
from tierlake.functions.times import instant_to_utc_ntz
from tierlake.session import get_shuffle_partitions
from tierlake.sources.small_lists import collect_bounded
from tierlake.sources.table import Lakehouse

CLIENT_TIMEOUT_MS = 60_000

_RECORD_SCHEMA = "partition_id bigint, record_offset bigint, key binary, value binary"

# Spark's JSON writer truncates timestamps to milliseconds by default.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class DeliveryError(RuntimeError):
    """Messages could not be delivered to a topic."""


@contextmanager
def _wrap_delivery_errors(topic: str) -> Iterator[None]:
    try:
        yield
    except (Py4JJavaError, PySparkException, OSError) as error:
        raise DeliveryError(f"delivery to topic {topic!r} failed") from error


def validate_topics(topics: Sequence[str]) -> list[str]:
    """Return the topics as a list, raising ``ValueError`` for a bare string or an empty sequence."""
    if isinstance(topics, str) or not topics:
        raise ValueError("a subscription needs a list of at least one topic")
    return list(topics)


def rows_to_records(df: DataFrame) -> DataFrame:
    """Serialize each row to a record with a null key and a UTF-8 JSON value."""
    value = to_json(struct("*"), _JSON_TIMESTAMP_OPTIONS)
    return df.select(
        lit(None).cast("binary").alias("key"), value.cast("binary").alias("value")
    )


def records_to_rows(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize the output of ``rows_to_records``, replacing key and value with the columns of ``schema``."""
    decoded_df = records_df.withColumn(
        "_row", from_json(col("value").cast("string"), schema)
    ).drop("key", "value")
    return decoded_df.select("*", "_row.*").drop("_row")


def generate_test_records(spark: SparkSession, count: int = 100) -> DataFrame:
    """Generate records with null keys and values "0", "1", "2", etc., to check that a new topic accepts writes."""
    return spark.range(count).selectExpr(
        "binary(NULL) AS key", "binary(string(id)) AS value"
    )


def kafka_records_to_messages(records_df: DataFrame) -> DataFrame:
    """Map Kafka source records to the message schema of the streaming jobs. The key identifies the publisher."""
    return records_df.select(
        col("offset").alias("sequence_number"),
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        instant_to_utc_ntz("timestamp").alias("enqueued_time"),
        instant_to_utc_ntz(current_timestamp()).alias("fetched_time"),
        col("key").cast("string").alias("publisher"),
        col("value").alias("body"),
    )


def _quote_jaas_value(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka endpoint. Connections use SASL/PLAIN over TLS if a username is given.

    Reading and writing require Spark's ``spark-sql-kafka-0-10`` package on the classpath.
    """

    bootstrap_servers: str
    username: str | None = None
    password: str = field(default="", repr=False)

    def connection_options(self) -> dict[str, str]:
        """Return the connection and authentication options for Spark's Kafka connector."""
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.request.timeout.ms": str(CLIENT_TIMEOUT_MS),
        }
        if self.username is None:
            return options
        credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
        return options | {
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": f"org.apache.kafka.common.security.plain.PlainLoginModule required {credentials};",
        }

    def subscription_options(
        self, group: str, topics: Sequence[str], batch_records: int = 0
    ) -> dict[str, str]:
        """Return connector options for reading as a consumer group. A nonzero ``batch_records`` caps the batch size."""
        return self.connection_options() | {
            **({"maxOffsetsPerTrigger": str(batch_records)} if batch_records else {}),
            "subscribe": ",".join(validate_topics(topics)),
            "startingOffsets": "earliest",
            "kafka.group.id": group,
            "kafka.session.timeout.ms": str(CLIENT_TIMEOUT_MS),
        }

    def subscribe(
        self,
        spark: SparkSession,
        group: str,
        topics: Sequence[str],
        batch_records: int = 0,
    ) -> DataFrame:
        """Stream messages from the topics, starting at the earliest offset unless resuming from a checkpoint.

        Offset ranges are split across tasks by size, so a hot topic partition is read in parallel.
        """
        options = self.subscription_options(group, topics, batch_records) | {
            "minPartitions": get_shuffle_partitions(spark)
        }
        return kafka_records_to_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def send(self, records_df: DataFrame, topic: str) -> None:
        """Write key-value records, blocking until all in-sync replicas have acknowledged them."""
        options = self.connection_options() | {"topic": topic, "kafka.acks": "all"}
        with _wrap_delivery_errors(topic):
            records_df.write.format("kafka").options(**options).save()

    def publish(self, df: DataFrame, topic: str) -> None:
        """Send each row as a JSON message with a null key."""
        self.send(rows_to_records(df), topic)


@dataclass(frozen=True)
class FolderBroker:
    """Stores each topic as a table of records with offsets, for environments without a broker.

    Records are distributed evenly across ``partitions``, which defaults to the session's shuffle
    partition count. Each write is atomic.
    """

    lake: Lakehouse
    partitions: int | None = None

    def send(self, records_df: DataFrame, topic: str) -> None:
        """Append key-value records to the topic."""
        self._append(records_df.repartition(self._partition_count()), topic)

    def publish(self, df: DataFrame, topic: str) -> None:
        """Append each row as a JSON message with a null key. Repartition before serializing to shuffle less data."""
        self._append(rows_to_records(df.repartition(self._partition_count())), topic)

    def records(self, topic: str) -> DataFrame:
        """Return all records in a topic with their partitions and offsets."""
        return self.lake.table(topic).read().select(lit(topic).alias("topic"), "*")

    def _partition_count(self) -> int:
        return self.partitions or get_shuffle_partitions(self.lake.spark)

    def _append(self, partitioned_df: DataFrame, topic: str) -> None:
        """Append records. Each task writes one topic partition and assigns its offsets, so no window is needed."""
        with _wrap_delivery_errors(topic):
            table = self.lake.table(topic).create_if_absent(
                StructType.fromDDL(_RECORD_SCHEMA)
            )
            record_counts = dict(
                collect_bounded(
                    table.read().groupBy("partition_id").count(), "topic partitions"
                )
            )
            end_offsets = lit(
                [
                    record_counts.get(partition_id, 0)
                    for partition_id in range(self._partition_count())
                ]
            )
            offset = get(end_offsets, spark_partition_id()) + row_index_in_partition()
            table.append(
                partitioned_df.withColumns(
                    {"partition_id": spark_partition_id(), "record_offset": offset}
                )
            )
