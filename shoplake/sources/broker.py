"""Message broker implementations backed by Kafka or by a folder of Parquet files.

Both return rows with the ``topic_messages`` schema and accept the output of ``messages.route_events``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, make_valid_utf8, unix_micros

from shoplake.events import TOPICS
from shoplake.functions.times import batch_time, from_micros
from shoplake.sources.staging import AppendOnlyTable
from shoplake.sources.storage import StoragePath
from shoplake.sources.store import BatchId
from shoplake.sources.tables import SCHEMAS, stream_files


class Broker(ABC):
    """Interface for publishing and subscribing to the shop's four topics."""

    @abstractmethod
    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of all topics, starting from the earliest offsets."""

    @abstractmethod
    def send(self, messages: DataFrame, batch_id: BatchId, state_dir: str) -> None:
        """Publish each message in a batch to its ``topic``, without a key. ``state_dir`` is private to the producer."""


@dataclass(frozen=True)
class FileBroker(Broker):
    """Parquet-backed broker. Any number of streams can publish to the folder, each with exactly-once semantics."""

    folder: str
    files_per_batch: int | None = None

    def subscribe(self, spark: SparkSession) -> DataFrame:
        StoragePath(spark, self.folder).make_folder()
        return stream_files(spark, self.folder, "topic_messages", self.files_per_batch)

    def send(self, messages: DataFrame, batch_id: BatchId, state_dir: str) -> None:
        records = messages.selectExpr(
            "topic",
            "0L AS partition_id",
            "intake_id AS msg_offset",
            "received_at AS produced_at",
            "received_at AS consumed_at",
            "payload",
        )
        AppendOnlyTable(
            messages.sparkSession, self.folder, SCHEMAS["topic_messages"], state_dir
        ).add(records, batch_id)

    def published(self, spark: SparkSession) -> DataFrame:
        """Return all messages published so far. A message's offset is the ``intake_id`` of its event."""
        return AppendOnlyTable(spark, self.folder, SCHEMAS["topic_messages"]).read()


@dataclass(frozen=True)
class KafkaBroker(Broker):
    """Kafka-backed broker. Requires the ``spark-sql-kafka-0-10`` package; ``options`` are passed to that connector.

    Spark writes to Kafka with at-least-once semantics. A message resent after a failure is identical to
    the original, including any generated order ID, and can be identified by its ``intake_id`` header.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            subscribe=",".join(TOPICS), startingOffsets="earliest"
        )
        return from_kafka_records(reader.options(**self._connection()).load())

    def send(self, messages: DataFrame, batch_id: BatchId, state_dir: str) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self._connection()
        ).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``consumed_at`` is the batch timestamp, which is stable across retries."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        from_micros(unix_micros("timestamp")).alias("produced_at"),
        batch_time().alias("consumed_at"),
        make_valid_utf8(col("value").cast("string")).alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    return messages.select(
        "topic",
        col("payload").cast("binary").alias("value"),
        expr(
            "array(struct('intake_id' AS key, binary(string(intake_id)) AS value))"
        ).alias("headers"),
    )
