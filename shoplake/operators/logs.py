"""Counters, histograms and audits rebuilt from the message log and the write log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from shoplake.events import DEAD_LETTER
from shoplake.functions.status import FAILURE_THRESHOLDS
from shoplake.functions.times import (
    HOUR,
    SECOND,
    floor_div,
    floor_time,
    from_micros,
    to_micros,
)
from shoplake.functions.values import json_string
from shoplake.operators import health
from shoplake.operators.frames import union_by_name, with_json_object
from shoplake.operators.ordered import exact_quantiles
from shoplake.operators.series import (
    STEP,
    running_totals,
    ceil_to_tick,
    tick_to_timestamp,
)
from shoplake.session import checkpointed

MESSAGE_KEY = ("topic", "partition_id", "msg_offset")

# Upper bounds of the write latency histogram buckets, in seconds, formatted as ``le`` labels.
LATENCY_BOUNDS = (
    "0.005 0.01 0.025 0.05 0.075 0.1 0.25 0.5 0.75 1.0 2.5 5.0 7.5 10.0 +Inf".split()
)

# The ``instance_id`` of series that cover all instances.
ALL_INSTANCES = "all"

_OFFSETS_PER_BLOCK = 1 << 16


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries, keeping the row with the earliest ``consumed_at`` for each message."""
    first_delivery = F.min(struct("consumed_at", "produced_at", "payload")).alias(
        "first"
    )
    messages = deliveries.groupBy(*MESSAGE_KEY).agg(first_delivery)
    return messages.select(
        *MESSAGE_KEY, "first.produced_at", "first.consumed_at", "first.payload"
    )


def event_counters(deliveries: DataFrame, write_log: DataFrame) -> DataFrame:
    """Compute the produced, failed, consumed and batch write counter totals per label."""
    label = coalesce("topic", "event_type").alias("label")
    return (
        _build_counter_increments(deliveries, write_log)
        .groupBy("metric", label)
        .agg(count("*").alias("total"))
    )


def counter_samples(deliveries: DataFrame) -> DataFrame:
    """Compute each topic's cumulative delivery count at every tick the log spans, including ticks with no traffic."""
    totals = running_totals(
        deliveries.selectExpr("topic", "consumed_at AS ts", "1 AS added"), ["topic"]
    )
    dlq_status = FAILURE_THRESHOLDS.status(col("running_total"))
    return totals.withColumn(
        "status", when(col("topic") == DEAD_LETTER.topic, dlq_status)
    )


def metric_samples(deliveries: DataFrame, write_log: DataFrame) -> DataFrame:
    """Rebuild a ``metric_samples`` table from the logs, with all eight metrics under ``ALL_INSTANCES``.

    Use this to compute rates, scores, latency quantiles and dashboards without a metrics collector, or to
    backfill them after a collector outage.
    """
    dead_letters = deliveries.filter(col("topic") == DEAD_LETTER.topic)
    next_tick = from_micros(ceil_to_tick(to_micros(col("ts"))) * STEP)
    histograms = write_latency_histogram(
        write_log.withColumn("ts", next_tick), per="ts"
    )
    writes = write_log.filter("write_seconds IS NOT NULL")
    increments_by_metric = {
        health.DEAD_LETTERS: dead_letters.selectExpr(
            "consumed_at AS ts", "1D AS added"
        ),
        health.LATENCY_BUCKETS: histograms.selectExpr(
            "le", "ts", "double(bucket_count) AS added"
        ),
        health.LATENCY_COUNT: writes.selectExpr("ts", "1D AS added"),
        health.LATENCY_SUM: writes.selectExpr("ts", "write_seconds AS added"),
    }
    event_increments = _build_counter_increments(deliveries, write_log).withColumn(
        "added", lit(1.0)
    )
    increments = union_by_name(
        [event_increments, _union_by_metric(increments_by_metric)]
    ).withColumn("instance_id", lit(ALL_INSTANCES))
    totals = running_totals(increments, health.SERIES)
    return totals.select(
        *health.SERIES,
        tick_to_timestamp().alias("ts"),
        col("running_total").alias("sample_value"),
    )


def write_latency_histogram(
    write_log: DataFrame, per: str = "instance_id"
) -> DataFrame:
    """Build a cumulative write latency histogram per group, with the group's write count and total duration."""
    buckets = (
        f"struct('{le}' AS le, count_if(write_seconds <= double('{le}')) AS bucket_count)"
        for le in LATENCY_BOUNDS
    )
    return (
        write_log.filter("write_seconds IS NOT NULL")
        .groupBy(per)
        .agg(
            array(*map(expr, buckets)).alias("buckets"),
            count("*").alias("write_count"),
            F.sum("write_seconds").alias("seconds_sum"),
        )
        .select(per, inline("buckets"), "write_count", "seconds_sum")
    )


def delivery_delays(deliveries: DataFrame) -> DataFrame:
    """Summarize the latency in seconds from producing a message to its first delivery, per topic and arrival hour.

    This is consumer lag in time rather than in messages. Delays can be negative if the producer's clock is ahead.
    """
    topic_hour = struct(
        "topic", floor_time(col("consumed_at"), HOUR).alias("hour_start")
    )
    delay_seconds = (
        to_micros(col("consumed_at")) - to_micros(col("produced_at"))
    ) / SECOND
    delay_counts = checkpointed(
        _get_first_delivery_times(deliveries)
        .groupBy(topic_hour.alias("hour"), delay_seconds.alias("seconds"))
        .count()
    )
    totals = delay_counts.groupBy("hour").agg(
        F.sum("count").alias("messages"), F.max("seconds").alias("max_seconds")
    )
    quantiles = exact_quantiles(
        delay_counts, "hour", "seconds", {"median_seconds": 0.5, "p99_seconds": 0.99}
    )
    return totals.join(quantiles, "hour").select(
        "hour.*", "messages", "median_seconds", "p99_seconds", "max_seconds"
    )


def offset_audit(deliveries: DataFrame) -> DataFrame:
    """Count redeliveries and missing offsets per topic partition.

    Gaps are detected within offset blocks and then between blocks, so no task sorts a whole topic partition.
    """
    partition_key = ("topic", "partition_id")
    block_window = Window.partitionBy(*partition_key, "block").orderBy("msg_offset")
    block_stats = (
        deliveries.groupBy(*MESSAGE_KEY)
        .count()
        .withColumn("block", floor_div(col("msg_offset"), _OFFSETS_PER_BLOCK))
        .withColumn("gap", col("msg_offset") - lag("msg_offset").over(block_window) - 1)
        .groupBy(*partition_key, "block")
        .agg(
            F.min("msg_offset").alias("low"),
            F.max("msg_offset").alias("high"),
            F.sum("count").alias("rows"),
            count("*").alias("offsets"),
            expr("count_if(gap > 0) AS inner_gaps"),
            F.max("gap").alias("inner_gap"),
        )
    )
    return (
        block_stats.withColumn(
            "gap",
            col("low")
            - lag("high").over(Window.partitionBy(*partition_key).orderBy("block"))
            - 1,
        )
        .groupBy(*partition_key)
        .agg(
            expr("min(low) AS first_offset"),
            expr("max(high) AS last_offset"),
            expr("sum(rows) AS deliveries"),
            expr("sum(offsets) AS messages"),
            expr("sum(rows) - sum(offsets) AS redeliveries"),
            expr("max(high) - min(low) + 1 - sum(offsets) AS missing"),
            expr("sum(inner_gaps) + count_if(gap > 0) AS gaps"),
            expr("max(greatest(inner_gap, gap, 0)) AS longest_gap"),
        )
    )


def _get_first_delivery_times(deliveries: DataFrame) -> DataFrame:
    """Deduplicate like ``first_deliveries``, but omit the payload to avoid reading and shuffling it."""
    return deliveries.groupBy(*MESSAGE_KEY).agg(
        min_by("produced_at", "consumed_at").alias("produced_at"),
        F.min("consumed_at").alias("consumed_at"),
    )


def _build_counter_increments(deliveries: DataFrame, write_log: DataFrame) -> DataFrame:
    """Return one ``(metric, topic, event_type, ts)`` row per increment of the four event counters.

    A message counts as produced once, regardless of redeliveries. Only dead letter payloads are parsed.
    """
    is_dead_letter = col("topic") == DEAD_LETTER.topic
    dead_letters = with_json_object(
        first_deliveries(deliveries.filter(is_dead_letter)),
        "STRUCT<event_type VARIANT>",
    )
    rejected_event_type = json_string(col("event.event_type")).alias("event_type")
    return _union_by_metric(
        {
            health.PRODUCED: _get_first_delivery_times(
                deliveries.filter(~is_dead_letter)
            ).selectExpr("topic", "produced_at AS ts"),
            health.FAILED: dead_letters.select(
                rejected_event_type, col("produced_at").alias("ts")
            ),
            health.CONSUMED: deliveries.selectExpr("topic", "consumed_at AS ts"),
            health.BATCHES: write_log.select("topic", "ts"),
        }
    )


def _union_by_metric(dfs_by_metric: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.withColumn("metric", lit(metric)) for metric, df in dfs_by_metric.items()
    )
