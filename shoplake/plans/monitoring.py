"""Monitoring queries: rates, latency and lag evaluated every 15 seconds, plus dashboards and log audits."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import dashboards, health, lag, logs
from shoplake.operators.series import with_eval_ts
from shoplake.sources.tables import MONITORING_TABLES, read_table, read_tables


def topic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events produced and consumed per second by instance and topic, adjusted for counter resets."""
    return with_eval_ts(
        health.topic_rates(read_table(spark, data_dir, "metric_samples"))
    )


def end_to_end_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide rates of valid, consumed and invalid events and of batch writes."""
    return with_eval_ts(
        health.throughput(read_table(spark, data_dir, "metric_samples"))
    )


def dlq_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation failures per minute by instance and event type."""
    return with_eval_ts(
        health.compute_failure_rates(read_table(spark, data_dir, "metric_samples"))
    )


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of valid events over a trailing five-minute window, with its status."""
    return with_eval_ts(
        health.quality_score(read_table(spark, data_dir, "metric_samples"))
    )


def write_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 write latency per instance from histogram bucket counters."""
    return with_eval_ts(
        health.write_latency_quantiles(read_table(spark, data_dir, "metric_samples"))
    )


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide totals of produced events, failures, batches and dead letters over time."""
    return with_eval_ts(
        health.counter_totals(read_table(spark, data_dir, "metric_samples"))
    )


def hourly_metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample every series to hourly resolution for long-term storage."""
    return health.hourly_rollup(read_table(spark, data_dir, "metric_samples"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lag per consumer group and partition over time."""
    return with_eval_ts(_partition_lag(spark, data_dir))


def lag_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total consumer lag per topic over time."""
    return with_eval_ts(lag.topic_lag(_partition_lag(spark, data_dir)))


def lag_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interval in which a consumer group's partition lag stayed at or above the warning threshold."""
    return lag.find_alert_episodes(_partition_lag(spark, data_dir))


def active_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of topics reported by the broker over time."""
    return with_eval_ts(lag.active_topics(read_table(spark, data_dir, "end_offsets")))


def throughput_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the throughput and lag dashboard for the hour ending at the latest sample."""
    samples, end_offsets, committed_offsets = read_tables(
        spark, data_dir, *MONITORING_TABLES
    )
    return dashboards.throughput_dashboard(
        samples, end_offsets, committed_offsets, _newest(samples)
    )


def data_quality_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dead-letter and quality score dashboard for the six hours ending at the latest sample."""
    samples = read_table(spark, data_dir, "metric_samples")
    return dashboards.data_quality_dashboard(samples, _newest(samples))


def ingest_health_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the end-to-end health dashboard for the three hours ending at the latest sample."""
    samples, end_offsets, committed_offsets = read_tables(
        spark, data_dir, *MONITORING_TABLES
    )
    return dashboards.ingest_health_dashboard(
        samples, end_offsets, committed_offsets, _newest(samples)
    )


def event_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the produced, failed, consumed and written counts from the logs."""
    return logs.event_counters(
        *read_tables(spark, data_dir, "topic_messages", "write_log")
    )


def counter_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative message counts per topic. The ``orders.dlq`` count is the dead-letter queue size."""
    return with_eval_ts(
        logs.counter_samples(read_table(spark, data_dir, "topic_messages"))
    )


def rebuild_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild fleet-wide metric samples for the dashboards from the message and write logs."""
    return logs.metric_samples(
        *read_tables(spark, data_dir, "topic_messages", "write_log")
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message latency from production to first delivery, per topic and hour."""
    return logs.delivery_delays(read_table(spark, data_dir, "topic_messages"))


def write_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative histogram of write durations per instance."""
    return logs.write_latency_histogram(read_table(spark, data_dir, "write_log"))


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and redelivered messages per partition."""
    return logs.offset_audit(read_table(spark, data_dir, "topic_messages"))


def _partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return lag.partition_lag(
        *read_tables(spark, data_dir, "end_offsets", "committed_offsets")
    )


def _newest(samples: DataFrame) -> datetime:
    return samples.agg(F.max("ts")).first()[0] or datetime.now(UTC)
