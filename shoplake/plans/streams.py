"""Streaming queries: each runs a streaming job over all available input and returns the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.session import new_work_folder
from shoplake.sources.tables import stream_table, table_path
from shoplake.streaming.flushing import WriteBatches
from shoplake.streaming.health import (
    CurrentLag,
    DeadLetterSpikes,
    EventCounters,
    WindowedHealth,
    union_offset_streams,
)
from shoplake.streaming.orders import HourlyRevenue, OrderShipmentMatch
from shoplake.streaming.redeliveries import UniqueMessages
from shoplake.streaming.visits import CustomerVisits

_ALL_FILES = 2**31 - 1


def stream_event_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of messages consumed per topic and the dead-letter queue size."""
    job = EventCounters(spark, new_work_folder(spark, "event-counters"))
    return job.drain(stream_table(spark, data_dir, "topic_messages")).read()


def stream_windowed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and quality score over one- and five-minute sliding windows."""
    job = WindowedHealth(spark, new_work_folder(spark, "windowed-health"))
    return job.drain(stream_table(spark, data_dir, "topic_messages")).read()


def stream_dlq_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead-letter records per five-minute window and flag spikes relative to the preceding hour."""
    job = DeadLetterSpikes(spark, new_work_folder(spark, "dead-letter-spikes"))
    return job.drain(stream_table(spark, data_dir, "topic_messages")).read()


def stream_current_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest lag per consumer group and partition."""
    ends, commits = (
        stream_table(spark, data_dir, name)
        for name in ("end_offsets", "committed_offsets")
    )
    return (
        CurrentLag(spark, new_work_folder(spark, "current-lag"))
        .drain(union_offset_streams(ends, commits))
        .read()
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages, keeping the first delivery of each."""
    job = UniqueMessages(spark, new_work_folder(spark, "unique-messages"))
    return job.drain(stream_table(spark, data_dir, "topic_messages")).read()


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue per event hour and category, and count orders that arrived after their window closed."""
    job = HourlyRevenue(spark, new_work_folder(spark, "hourly-revenue"))
    return job.drain(stream_table(spark, data_dir, "topic_messages")).read()


def stream_order_shipment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as shipped within 12 hours, overdue, or still waiting."""
    job = OrderShipmentMatch(spark, new_work_folder(spark, "order-states"))
    return job.drain(stream_table(spark, data_dir, "topic_messages")).read()


def stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's page views into visits, using a 30-minute inactivity gap."""
    job = CustomerVisits(spark, new_work_folder(spark, "visits"))
    return job.drain(stream_table(spark, data_dir, "page_views")).read()


def stream_flush_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's write batches, flushed at 500 buffered records for a topic or after 30 seconds."""
    job = WriteBatches(
        spark,
        new_work_folder(spark, "write-batches"),
        table_path(data_dir, "partition_owners"),
    )
    # The table's files are not ordered by time, so read them in a single micro-batch for the job to sort.
    return (
        job.drain(stream_table(spark, data_dir, "topic_messages", _ALL_FILES))
        .flush_rest()
        .read()
    )
