"""Dead-letter table that stores rejected events with their full payloads for inspection and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from shoplake.events import DEAD_LETTER
from shoplake.functions.times import batch_time
from shoplake.operators.messages import dead_letters, route_events
from shoplake.operators.validation import is_valid, normalize_kind, validate
from shoplake.sources.broker import Broker, FileBroker
from shoplake.sources.storage import StoragePath
from shoplake.sources.store import BatchId
from shoplake.sources.tables import file_stream_reader
from shoplake.streaming.job import start_query

_SCHEMA = (
    "intake_id bigint, event_type string, bad_fields string, error_text string, payload string,"
    " received_at timestamp_ntz"
)


class DeadLetterTable:
    """A dead-letter table stored under ``folder``.

    Collection and replay both run as streaming queries that stop after processing all available data. Checkpoints
    make each run incremental, so no event is dead-lettered or republished twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._letters = f"{self._folder}/letters"
        StoragePath(spark, self._letters).make_folder()

    def collect_rejects(self, raw_events: DataFrame) -> None:
        """Validate the ``raw_events`` stream and append rejected events to the table."""
        writer = (
            dead_letters(validate(raw_events))
            .writeStream.format("parquet")
            .option("path", self._letters)
        )
        start_query(writer, f"{self._folder}/collecting", None).awaitTermination()

    def read(self) -> DataFrame:
        """Return all events rejected at ingestion."""
        return self._spark.read.schema(_SCHEMA).parquet(self._letters)

    def replay(self, broker: Broker) -> None:
        """Republish dead letters that pass validation after whitespace trimming and case normalization.

        Events are validated against their original ingestion time but published with the current time,
        so they never land in an arrival day that has already been merged.
        """
        state_dir = f"{self._folder}/replaying"

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            broker.send(batch_df, BatchId.of_stream(self._spark, batch_id), state_dir)

        repaired_df = _repair_and_validate(
            file_stream_reader(self._spark).schema(_SCHEMA).parquet(self._letters)
        )
        messages = route_events(repaired_df.filter(is_valid())).withColumn(
            "received_at", batch_time()
        )
        start_query(
            messages.writeStream.foreachBatch(publish_batch), state_dir, None
        ).awaitTermination()

    def beyond_repair(self) -> DataFrame:
        """Return dead letters that still fail validation after repair, with their remaining errors."""
        return dead_letters(_repair_and_validate(self.read()))

    def outcomes(self, broker: FileBroker) -> DataFrame:
        """Return each dead letter's normalized event type, whether it was republished to ``broker``, and its topic."""
        events = broker.published(self._spark).filter(col("topic") != DEAD_LETTER.topic)
        joined_df = self.read().join(
            events.selectExpr("msg_offset AS intake_id", "topic"), "intake_id", "left"
        )
        return joined_df.select(
            "intake_id",
            normalize_kind(col("event_type")).alias("event_type"),
            isnotnull("topic").alias("recovered"),
            coalesce("topic", lit(DEAD_LETTER.topic)).alias("topic"),
        )


def _repair_and_validate(rejected_df: DataFrame) -> DataFrame:
    return validate(
        rejected_df.selectExpr(
            "intake_id", "event_type AS kind", "received_at", "payload"
        ),
        repair=True,
    )
