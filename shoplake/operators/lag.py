"""Consumer lag over time, from sampled end offsets and committed offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by

from shoplake.functions.status import PARTITION_LAG_THRESHOLDS, TOPIC_LAG_THRESHOLDS
from shoplake.operators.ordered import find_consecutive_runs
from shoplake.operators.series import get_latest_values_per_tick, tick_to_timestamp

PARTITION_KEY = ("topic", "partition_id")
CONSUMER_PARTITION_KEY = ("consumer_group", *PARTITION_KEY)


def partition_lag(end_offsets: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Compute lag in messages per consumer group and partition, at each tick where both offsets are available.

    The offsets are sampled independently, so lag can be negative.
    """
    latest_ends = get_latest_values_per_tick(end_offsets, PARTITION_KEY, "end_offset")
    latest_commits = get_latest_values_per_tick(
        committed_offsets, CONSUMER_PARTITION_KEY, "committed_offset"
    )
    lag = col("end_offset") - col("committed_offset")
    return latest_commits.join(latest_ends, [*PARTITION_KEY, "tick"]).select(
        *CONSUMER_PARTITION_KEY,
        "tick",
        lag.alias("lag_messages"),
        PARTITION_LAG_THRESHOLDS.status(lag).alias("status"),
    )


def get_latest_lag(end_offsets: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Return the latest lag per consumer group and partition. Lag is null before the group's first commit."""
    latest_ends = end_offsets.groupBy(*PARTITION_KEY).agg(
        max_by("end_offset", "ts").alias("end_offset")
    )
    latest_commits = committed_offsets.groupBy(*CONSUMER_PARTITION_KEY).agg(
        max_by("committed_offset", "ts").alias("committed_offset")
    )
    lag = col("end_offset") - col("committed_offset")
    offsets = latest_commits.join(latest_ends, list(PARTITION_KEY), "left").select(
        *CONSUMER_PARTITION_KEY, "end_offset", "committed_offset"
    )
    return offsets.withColumns(
        {"lag_messages": lag, "status": PARTITION_LAG_THRESHOLDS.status(lag)}
    )


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Derive each topic partition's ``end_offset`` from the given messages."""
    return messages.groupBy(*PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("end_offset")
    )


def topic_lag(lag: DataFrame) -> DataFrame:
    """Sum ``partition_lag`` across all consumer groups and partitions of each topic."""
    return (
        lag.groupBy("topic", "tick")
        .agg(
            count("*").alias("series_count"),
            F.sum("lag_messages").alias("lag_messages"),
        )
        .withColumn("status", TOPIC_LAG_THRESHOLDS.status(col("lag_messages")))
    )


def find_alert_episodes(lag: DataFrame) -> DataFrame:
    """Find each continuous period of ``partition_lag`` at or above the warning threshold, with its earliest peak."""
    alerts = lag.filter(col("lag_messages") >= PARTITION_LAG_THRESHOLDS.steps["yellow"])
    peak_candidates = alerts.withColumn(
        "peak", expr("struct(-lag_messages AS depth, tick)")
    )
    peak_lag = -col("peak.depth")
    return find_consecutive_runs(
        peak_candidates, CONSUMER_PARTITION_KEY, "tick", {"peak": F.min}
    ).select(
        *CONSUMER_PARTITION_KEY,
        tick_to_timestamp("run_start").alias("started_at"),
        tick_to_timestamp("run_end").alias("ended_at"),
        peak_lag.alias("peak_lag"),
        tick_to_timestamp("peak.tick").alias("peak_at"),
        PARTITION_LAG_THRESHOLDS.status(peak_lag).alias("worst_status"),
    )


def active_topics(end_offsets: DataFrame) -> DataFrame:
    """Count the topics with a current end offset at each tick, whether or not the offset is advancing."""
    return (
        get_latest_values_per_tick(end_offsets, ["topic"], "end_offset")
        .groupBy("tick")
        .agg(count("*").alias("topics"))
    )
