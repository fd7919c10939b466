"""Live monitoring of the message stream: counters, throughput, dead-letter alerts and consumer lag."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    sequence,
)

from shoplake.events import DEAD_LETTER
from shoplake.functions.status import PARTITION_LAG_THRESHOLDS
from shoplake.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    from_micros,
    to_micros,
)
from shoplake.operators.frames import union_by_name
from shoplake.operators.health import with_quality_score
from shoplake.operators.lag import PARTITION_KEY, CONSUMER_PARTITION_KEY
from shoplake.operators.series import STEP
from shoplake.sources.staging import AppendOnlyTable
from shoplake.sources.store import BatchId, BatchTable, KeyedTable
from shoplake.streaming.job import SMALL_STATE_SETTINGS, LiveTable


class EventCounters(LiveTable):
    """Maintains running counts of messages consumed per topic and of the dead-letter queue size."""

    output_mode = "complete"
    settings = SMALL_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "topic string, consumed bigint, dlq_size bigint, last_consumed_at timestamp_ntz"
        self.table = BatchTable(spark, f"{folder}/counts", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("topic").agg(
            F.count("*").alias("consumed"),
            count_if(col("topic") == DEAD_LETTER.topic).alias("dlq_size"),
            F.max("consumed_at").alias("last_consumed_at"),
        )

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        self.table.replace(rows, batch)


class _SlidingWindowCounts(LiveTable):
    """Counts valid and invalid messages per arrival-time bucket (slot) and rolls the slots up into sliding windows.

    Each message is counted once, regardless of how many windows contain it. There is no watermark: late messages
    update their windows, at the cost of one small state row per slot.
    """

    output_mode = "update"
    settings = SMALL_STATE_SETTINGS
    slot_length: int
    # A slot contributes to the windows that end at that slot or up to this many slots after it.
    reach: int

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._slots = KeyedTable(
            spark,
            f"{folder}/slots",
            "slot bigint, valid bigint, invalid bigint",
            ["slot"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_invalid = col("topic") == DEAD_LETTER.topic
        slot = floor_div(to_micros(col("consumed_at")), self.slot_length)
        return stream.groupBy(slot.alias("slot")).agg(
            count_if(~is_invalid).alias("valid"), count_if(is_invalid).alias("invalid")
        )

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        min_slot, max_slot = rows.agg(F.min("slot"), F.max("slot")).first()
        if min_slot is None:
            return
        self._slots.upsert(rows, batch)
        slot = col("slot")
        counts = self._slots.read(
            lambda df: df.filter(
                slot.between(min_slot - self.reach, max_slot + self.reach)
            )
        )
        window_slots = counts.withColumn(
            "last_slot", explode(sequence(slot, slot + self.reach))
        )
        self.publish(
            window_slots.filter(
                col("last_slot").between(min_slot, max_slot + self.reach)
            ),
            batch,
        )

    @abstractmethod
    def publish(self, slots: DataFrame, batch: BatchId) -> None:
        """Write the windows a batch may have changed. ``slots`` holds each window's slots, keyed by ``last_slot``."""


class WindowedHealth(_SlidingWindowCounts):
    """Maintains throughput and quality score over trailing windows that slide every 15 seconds."""

    ranges_s = (60, 300)
    slot_length = STEP
    reach = max(ranges_s) * SECOND // STEP - 1

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "range_s int, window_end timestamp_ntz, valid_events bigint, invalid_events bigint,"
            " valid_per_s double, invalid_per_s double, score double, status string"
        )
        self.table = KeyedTable(
            spark, f"{folder}/windows", schema, ["range_s", "window_end"]
        )

    def publish(self, slots: DataFrame, batch: BatchId) -> None:
        windows = (
            slots.withColumn("range_s", explode(lit(list(self.ranges_s))))
            .filter(f"(last_slot - slot) * {STEP // SECOND} < range_s")
            .groupBy(
                "range_s",
                from_micros((col("last_slot") + 1) * STEP).alias("window_end"),
            )
            .agg(
                F.sum("valid").alias("valid_events"),
                F.sum("invalid").alias("invalid_events"),
            )
            .selectExpr(
                "*",
                "valid_events / range_s AS valid_per_s",
                "invalid_events / range_s AS invalid_per_s",
            )
        )
        self.table.upsert(with_quality_score(windows), batch)


class DeadLetterSpikes(_SlidingWindowCounts):
    """Maintains dead-letter counts per five-minute window and appends each spike to ``alerts`` once.

    A window is a spike if it contains at least ``min_letters`` dead letters, and more than ``factor`` times
    the mean of the windows in the preceding hour.
    """

    min_letters = 3
    factor = 3
    slot_length = 5 * MINUTE
    reach = HOUR // slot_length

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "window_start timestamp_ntz, dead_letters bigint, previous_hour bigint"
        self.table = KeyedTable(
            spark, f"{folder}/windows", f"{schema}, spike boolean", ["window_start"]
        )
        self.alerts = AppendOnlyTable(spark, f"{folder}/alerts", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return super().prepare(stream.filter(col("topic") == DEAD_LETTER.topic))

    def publish(self, slots: DataFrame, batch: BatchId) -> None:
        count = col("dead_letters")
        prev_hour_count = col("previous_hour")
        windows = (
            slots.groupBy(
                from_micros(col("last_slot") * self.slot_length).alias("window_start")
            )
            .agg(
                expr("sum(IF(slot = last_slot, invalid, 0)) AS dead_letters"),
                expr("sum(IF(slot < last_slot, invalid, 0)) AS previous_hour"),
            )
            .filter(count > 0)
            .withColumn(
                "spike",
                (count >= self.min_letters)
                & (count * self.reach > prev_hour_count * self.factor),
            )
        )
        self.table.upsert(windows, batch)
        new_spikes = (
            windows.filter("spike")
            .drop("spike")
            .join(self.alerts.read(), "window_start", "left_anti")
        )
        if not new_spikes.isEmpty():
            self.alerts.add(new_spikes, batch)


def union_offset_streams(
    end_offsets: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Union both offset streams into the input for ``CurrentLag``. End offsets have a null consumer group."""
    return union_by_name(
        [
            committed_offsets.withColumnRenamed("committed_offset", "offset"),
            end_offsets.withColumnRenamed("end_offset", "offset"),
        ]
    )


class CurrentLag(LiveTable):
    """Maintains consumer lag per group and partition: the latest end offset minus the latest committed offset.

    A batch rewrites only the partitions for which it has offset readings.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "consumer_group string, topic string, partition_id bigint, committed_offset bigint,"
            " end_offset bigint, lag_messages bigint, status string, updated_at timestamp_ntz"
        )
        self.table = KeyedTable(spark, f"{folder}/lag", schema, CONSUMER_PARTITION_KEY)
        readings_schema = "consumer_group string, topic string, partition_id bigint, offset bigint, ts timestamp_ntz"
        self._readings = KeyedTable(
            spark, f"{folder}/readings", readings_schema, CONSUMER_PARTITION_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        readings = stream.filter("offset IS NOT NULL").groupBy(*CONSUMER_PARTITION_KEY)
        return readings.agg(
            max_by("offset", "ts").alias("offset"), F.max("ts").alias("ts")
        )

    def apply(self, rows: DataFrame, batch: BatchId) -> None:
        self._readings.upsert(rows, batch)
        readings = self._readings.read(
            lambda df: df.join(rows, list(PARTITION_KEY), "left_semi")
        )
        end_offsets = readings.filter("consumer_group IS NULL").selectExpr(
            "topic", "partition_id", "offset AS end_offset", "ts AS end_ts"
        )
        commits = readings.filter("consumer_group IS NOT NULL").withColumnRenamed(
            "offset", "committed_offset"
        )
        lag = col("end_offset") - col("committed_offset")
        current_lag = commits.join(end_offsets, list(PARTITION_KEY), "left").select(
            "consumer_group",
            "topic",
            "partition_id",
            "committed_offset",
            "end_offset",
            lag.alias("lag_messages"),
            PARTITION_LAG_THRESHOLDS.status(lag).alias("status"),
            greatest("ts", "end_ts").alias("updated_at"),
        )
        self.table.upsert(current_lag, batch)
