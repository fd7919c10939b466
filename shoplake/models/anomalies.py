"""Anomaly detection on monitoring data, using a learned baseline for each series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    expm1,
    expr,
    greatest,
    lit,
    log1p,
    percentile_approx,
    struct,
    when,
)

from shoplake.functions.status import QUALITY_SCORE_THRESHOLDS
from shoplake.operators import health, lag
from shoplake.operators.frames import explode_records, union_by_name
from shoplake.operators.ordered import find_consecutive_runs
from shoplake.operators.series import tick_to_timestamp
from shoplake.session import checkpointed

_SIGNAL_KEYS = ["signal", "series"]
# These signals can be anomalous in either direction; the others only when they rise.
_TWO_SIDED_SIGNALS = ("produced_per_s", "consumed_per_s")
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bound on the spread: even for a very stable series, one standard deviation is a change of about 10%.
_MIN_SPREAD = 0.1
# Up to two minutes of missing or normal samples do not end an incident.
_MAX_QUIET_TICKS = 8


def compute_signals(
    samples: DataFrame, end_offsets: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Compute throughput, failure rate and p95 write latency per instance, and lag per consumer group and partition.

    Returns ``(signal, series, tick, value, alerting)``, where ``alerting`` is true if a fixed threshold is reached.
    """
    per_instance = (
        health.compute_counter_rates(
            samples, [health.PRODUCED, health.CONSUMED, health.FAILED]
        )
        .groupBy(col("instance_id").alias("series"), "tick")
        .agg(
            health.sum_metric_rate(health.PRODUCED).alias("produced"),
            health.sum_metric_rate(health.CONSUMED).alias("consumed"),
            coalesce(health.sum_metric_rate(health.FAILED), lit(0.0)).alias("failed"),
        )
    )
    failed_percent = expr("try_divide(100 * failed, produced + failed)")
    rate_readings = [
        _reading("produced_per_s", col("produced"), lit("green")),
        _reading("consumed_per_s", col("consumed"), lit("green")),
        _reading(
            "failed_percent",
            failed_percent,
            QUALITY_SCORE_THRESHOLDS.status(100 - failed_percent),
        ),
    ]
    latency = _reading("write_p95_ms", col("p95") * 1000, col("status"))
    consumer_lag = _reading(
        "lag_messages", greatest("lag_messages", lit(0)), col("status")
    )
    return union_by_name(
        [
            per_instance.select("series", "tick", explode_records(rate_readings)),
            health.write_latency_quantiles(samples).select(
                expr("instance_id AS series"), "tick", explode_records([latency])
            ),
            lag.partition_lag(end_offsets, committed_offsets).select(
                concat_ws("/", *lag.CONSUMER_PARTITION_KEY).alias("series"),
                "tick",
                explode_records([consumer_lag]),
            ),
        ]
    ).filter("value IS NOT NULL")


def compute_baselines(readings: DataFrame) -> DataFrame:
    """Compute each series' baseline ``centre`` and ``spread`` on a log scale.

    Uses the median and interquartile range, which are robust to the incidents themselves.
    """
    quartiles = percentile_approx(log1p("value"), [0.25, 0.5, 0.75])
    spread = greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(_MIN_SPREAD))
    return readings.groupBy(*_SIGNAL_KEYS).agg(
        quartiles[1].alias("centre"), spread.alias("spread")
    )


def find_incidents(
    readings: DataFrame,
    baselines: DataFrame,
    z_threshold: float = 4.0,
    min_ticks: int = 4,
) -> DataFrame:
    """Find runs of ``min_ticks`` or more readings that are at least ``z_threshold`` standard deviations from baseline.

    ``missed_by_thresholds`` flags incidents in which no anomalous reading reached a fixed alert threshold.
    """
    z_score = expr("(log1p(value) - centre) / spread")
    severity = when(col("signal").isin(*_TWO_SIDED_SIGNALS), F.abs(z_score)).otherwise(
        z_score
    )
    anomalies = (
        readings.join(baselines, _SIGNAL_KEYS)
        .withColumn(
            "peak",
            struct(severity.alias("severity"), "value", expm1("centre").alias("usual")),
        )
        .filter(severity >= z_threshold)
        .withColumn("ticks", lit(1))
    )
    run_aggregations = {"peak": F.max, "alerting": bool_or, "ticks": F.sum}
    return (
        find_consecutive_runs(
            anomalies, _SIGNAL_KEYS, "tick", run_aggregations, _MAX_QUIET_TICKS
        )
        .filter(col("ticks") >= min_ticks)
        .select(
            *_SIGNAL_KEYS,
            tick_to_timestamp("run_start").alias("started_at"),
            tick_to_timestamp("run_end").alias("ended_at"),
            col("peak.usual").alias("usual_value"),
            col("peak.value").alias("peak_value"),
            "peak.severity",
            expr("NOT alerting AS missed_by_thresholds"),
        )
    )


def detect_anomalies(
    samples: DataFrame, end_offsets: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Compute baselines from the monitoring data and return the incidents found in the same data."""
    readings = checkpointed(compute_signals(samples, end_offsets, committed_offsets))
    return find_incidents(readings, compute_baselines(readings))


def _reading(signal: str, value: Column, status: Column) -> dict[str, object]:
    return {
        "signal": signal,
        "value": value.cast("double"),
        "alerting": status != "green",
    }
