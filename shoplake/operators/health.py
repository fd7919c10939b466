"""Event pipeline health metrics, computed from ``metric_samples`` per ``tick`` of the time series grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    when,
)

from shoplake.functions.status import (
    FAILURE_THRESHOLDS,
    QUALITY_SCORE_THRESHOLDS,
    WRITE_P99_SECONDS_THRESHOLDS,
)
from shoplake.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    from_micros,
    to_micros,
)
from shoplake.operators.series import counter_rates, get_latest_values_per_tick

# Counter names reported by producers and consumers.
PRODUCED = "producer_events_total"
FAILED = "producer_events_failed_total"
CONSUMED = "consumer_events_total"
BATCHES = "consumer_s3_writes_total"
DEAD_LETTERS = "consumer_dlq_messages_total"
LATENCY_BUCKETS = "consumer_s3_write_seconds_bucket"
LATENCY_COUNT = "consumer_s3_write_seconds_count"
LATENCY_SUM = "consumer_s3_write_seconds_sum"

SERIES = ("metric", "instance_id", "topic", "event_type", "le")
SHORT_RANGE = MINUTE
LONG_RANGE = 5 * MINUTE
LATENCY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

_BOUND = r"\A(?:\+Inf|[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\z"
_RANK_TOLERANCE = 1e-9


def compute_counter_rates(
    samples: DataFrame, metrics: Sequence[str], window_micros: int = SHORT_RANGE
) -> DataFrame:
    """Compute the per-second ``rate`` for each series of the given counters."""
    return counter_rates(
        samples.filter(col("metric").isin(*metrics)),
        SERIES,
        "sample_value",
        window_micros,
    )


def get_current_samples(samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the latest ``sample_value`` per tick for each series of the given counters."""
    return get_latest_values_per_tick(
        samples.filter(col("metric").isin(*metrics)), SERIES, "sample_value"
    )


def sum_metric_rate(metric: str) -> Column:
    """Build an aggregate expression that sums a metric's rates, or is null if there are none."""
    return F.sum(when(col("metric") == metric, col("rate")))


def topic_rates(samples: DataFrame) -> DataFrame:
    """Compute events produced and consumed per second, by instance and topic."""
    by_topic = compute_counter_rates(samples, [PRODUCED, CONSUMED]).groupBy(
        "metric", "instance_id", "topic", "tick"
    )
    return by_topic.agg(F.sum("rate").alias("rate"))


def compute_failure_rates(samples: DataFrame) -> DataFrame:
    """Compute validation failures per minute, by instance and event type."""
    by_type = compute_counter_rates(samples, [FAILED]).groupBy(
        "instance_id", "event_type", "tick"
    )
    return by_type.agg(expr("60 * sum(rate) AS failures_per_min"))


def throughput(samples: DataFrame) -> DataFrame:
    """Compute produced, consumed and invalid event rates and the batch write rate across all instances."""
    by_tick = compute_counter_rates(
        samples, [PRODUCED, CONSUMED, FAILED, BATCHES]
    ).groupBy("tick")
    return by_tick.agg(
        sum_metric_rate(PRODUCED).alias("produced_per_s"),
        sum_metric_rate(CONSUMED).alias("consumed_per_s"),
        sum_metric_rate(FAILED).alias("invalid_per_s"),
        (sum_metric_rate(BATCHES) * 60).alias("batches_per_min"),
    )


def with_quality_score(df: DataFrame) -> DataFrame:
    """Add the percentage of valid events and its status, given ``valid_per_s`` and ``invalid_per_s``."""
    # The epsilon avoids division by zero when there is no traffic.
    score = expr("100 * valid_per_s / (valid_per_s + invalid_per_s + 0.0001D)")
    return df.withColumns(
        {"score": score, "status": QUALITY_SCORE_THRESHOLDS.status(score)}
    )


def quality_score(samples: DataFrame) -> DataFrame:
    """Compute the percentage of valid events over a five-minute window. Missing counters default to 0."""
    by_tick = compute_counter_rates(samples, [PRODUCED, FAILED], LONG_RANGE).groupBy(
        "tick"
    )
    rates = by_tick.agg(
        sum_metric_rate(PRODUCED).alias("valid_per_s"),
        sum_metric_rate(FAILED).alias("invalid_per_s"),
    )
    return with_quality_score(rates.fillna(0.0, ["valid_per_s", "invalid_per_s"]))


def counter_totals(samples: DataFrame) -> DataFrame:
    """Sum the current counter values across all instances. Totals drop when an instance restarts."""
    status = when(
        col("metric").isin(FAILED, DEAD_LETTERS),
        FAILURE_THRESHOLDS.status(col("total")),
    )
    return (
        get_current_samples(samples, [PRODUCED, FAILED, BATCHES, DEAD_LETTERS])
        .groupBy("metric", "tick")
        .agg(count("*").alias("series_count"), F.sum("sample_value").alias("total"))
        .withColumn("status", status)
    )


def write_latency_quantiles(samples: DataFrame) -> DataFrame:
    """Interpolate each instance's write latency quantiles from its histogram over the last five minutes."""
    buckets = (
        compute_counter_rates(
            samples.filter(col("le").rlike(_BOUND)), [LATENCY_BUCKETS], LONG_RANGE
        )
        .groupBy("instance_id", "tick", col("le").try_cast("double").alias("bound"))
        .agg(F.sum("rate").alias("rate"))
    )
    histogram_window = Window.partitionBy("instance_id", "tick").orderBy("bound")
    full_window = histogram_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = histogram_window.rowsBetween(Window.unboundedPreceding, -1)
    # Buckets are sampled separately, so their rates may not be monotonic; a running max corrects this.
    monotonic_buckets = buckets.select(
        "instance_id",
        "tick",
        "bound",
        lag("bound", default=0.0).over(histogram_window).alias("lower"),
        F.max("rate").over(histogram_window).alias("reached"),
        coalesce(F.max("rate").over(preceding_window), lit(0.0)).alias("passed"),
        F.max("rate").over(full_window).alias("total"),
    )
    return (
        monotonic_buckets.groupBy("instance_id", "tick")
        .agg(
            expr("max(bound) = double('inf') AND count(*) > 1 AS complete"),
            *(
                _interpolate_quantile(q).alias(name)
                for name, q in LATENCY_QUANTILES.items()
            ),
        )
        .filter("complete")
        .drop("complete")
        .withColumn("status", WRITE_P99_SECONDS_THRESHOLDS.status(col("p99")))
    )


def _interpolate_quantile(q: float) -> Column:
    rank = f"{q}D * total"
    interpolated = f"lower + (bound - lower) * least(try_divide({rank} - passed, reached - passed), 1)"
    reaches_rank = f"total > 0 AND reached >= {rank} * {1 - _RANK_TOLERANCE}D"
    return expr(
        f"min_by(IF(bound = double('inf'), lower, {interpolated}), IF({reaches_rank}, bound, NULL))"
    )


def hourly_rollup(samples: DataFrame) -> DataFrame:
    """Aggregate each series by hour: sample count, reset-adjusted increase, resets, longest gap and last value.

    Deltas are computed within each hour first, so only an hour's first sample depends on the previous hour.
    """
    points = (
        samples.filter("sample_value IS NOT NULL")
        .select(
            *SERIES,
            to_micros(col("ts")).alias("micros"),
            col("sample_value").alias("value"),
        )
        .distinct()
        .withColumn("hour", floor_div(col("micros"), HOUR))
    )
    hour_window = Window.partitionBy(*SERIES, "hour").orderBy("micros")
    hourly_stats = (
        _with_sample_deltas(
            points, lag("value").over(hour_window), lag("micros").over(hour_window)
        )
        .groupBy(*SERIES, "hour")
        .agg(
            count("*").alias("samples"),
            F.sum("step").alias("inner_steps"),
            count_if("reset").alias("inner_resets"),
            F.max("gap").alias("inner_gap"),
            F.min("micros").alias("micros"),
            min_by("value", "micros").alias("value"),
            F.max("micros").alias("closing_micros"),
            max_by("value", "micros").alias("closing_value"),
        )
    )
    series_window = Window.partitionBy(*SERIES).orderBy("hour")
    return _with_sample_deltas(
        hourly_stats,
        lag("closing_value").over(series_window),
        lag("closing_micros").over(series_window),
    ).select(
        *SERIES,
        from_micros(col("hour") * HOUR).alias("hour_start"),
        "samples",
        expr("inner_steps + step AS increase"),
        expr("inner_resets + int(reset) AS resets"),
        (greatest("inner_gap", "gap") / SECOND).alias("longest_gap_s"),
        "closing_value",
    )


def _with_sample_deltas(
    points: DataFrame, previous_value: Column, previous_micros: Column
) -> DataFrame:
    return points.withColumns(
        {"previous": previous_value, "gap": col("micros") - previous_micros}
    ).selectExpr(
        "*",
        "coalesce(value < previous, false) AS reset",
        "IF(value < previous, value, coalesce(value - previous, 0)) AS step",
    )
