"""The three monitoring dashboards, each a long-format table keyed by panel, series and timestamp.

A dashboard reads only the samples needed for its time range, so its cost does not grow with history.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shoplake.functions.status import (
    FAILURE_THRESHOLDS,
    PARTITION_LAG_THRESHOLDS,
    QUALITY_SCORE_THRESHOLDS,
    TOPIC_LAG_THRESHOLDS,
    WRITE_P99_SECONDS_THRESHOLDS,
    StatusThresholds,
)
from shoplake.functions.times import from_micros, to_naive_utc
from shoplake.operators import health, lag
from shoplake.operators.frames import explode_records, union_by_name
from shoplake.operators.series import LOOKBACK, STEP, with_eval_ts

_EPOCH = datetime(1970, 1, 1)
_TICK = timedelta(microseconds=STEP)


@dataclass(frozen=True)
class Panel:
    """A chart of one result column, split into series by ``labels``. With ``now_only``, a single-stat panel."""

    name: str
    column: str
    labels: tuple[str, ...] = ()
    metric: str | None = None
    thresholds: StatusThresholds | None = None
    now_only: bool = False


@dataclass(frozen=True)
class _TickRange:
    """The inclusive range of evaluation ticks that a dashboard displays."""

    first: int
    last: int

    @classmethod
    def ending(cls, now: datetime, span: timedelta = timedelta(0)) -> _TickRange:
        last_tick = (to_naive_utc(now) - _EPOCH) // _TICK
        return cls(last_tick - span // _TICK, last_tick)

    def visible(self, samples: DataFrame) -> DataFrame:
        """Filter ``samples`` to this tick range plus its lookback window."""
        start_micros = self.first * STEP - max(LOOKBACK, health.LONG_RANGE)
        end_micros = self.last * STEP
        return samples.filter(
            col("ts").between(
                from_micros(lit(start_micros)), from_micros(lit(end_micros))
            )
        )

    def show(self, result: DataFrame, *panels: Panel) -> DataFrame:
        """Unpivot ``result`` into rows for ``panels``, computing it only once for all of them."""
        points = result.filter(col("tick").between(self.first, self.last))
        return (
            points.select("tick", explode_records(map(self._point, panels)))
            .filter("panel_value IS NOT NULL")
            .select("panel", "series", "tick", "panel_value", "status")
        )

    def _point(self, panel: Panel) -> dict[str, object]:
        metric_filter = f"metric = '{panel.metric}'" if panel.metric else "true"
        panel_filter = (
            f"{metric_filter} AND tick >= {self.last if panel.now_only else self.first}"
        )
        labels_sql = ", ".join(
            f"coalesce(string({label}), '')" for label in panel.labels
        )
        return {
            "panel": panel.name,
            "series": expr(f"concat_ws('/', {labels_sql})") if labels_sql else "all",
            "panel_value": expr(f"IF({panel_filter}, double({panel.column}), NULL)"),
            "status": (
                panel.thresholds.status(col(panel.column))
                if panel.thresholds
                else expr("string(NULL)")
            ),
        }


def throughput_dashboard(
    samples: DataFrame,
    end_offsets: DataFrame,
    committed_offsets: DataFrame,
    now: datetime,
    span: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return rates by topic and lag by partition over ``span``, plus totals and p99 write latency at ``now``."""
    ticks = _TickRange.ending(now, span)
    current_tick = _TickRange.ending(now)
    topic_labels = ("instance_id", "topic")
    return _combine_panels(
        ticks.show(
            health.topic_rates(ticks.visible(samples)),
            Panel("produced_rate", "rate", topic_labels, health.PRODUCED),
            Panel("consumed_rate", "rate", topic_labels, health.CONSUMED),
        ),
        ticks.show(
            lag.partition_lag(
                ticks.visible(end_offsets), ticks.visible(committed_offsets)
            ),
            Panel(
                "partition_lag",
                "lag_messages",
                lag.CONSUMER_PARTITION_KEY,
                thresholds=PARTITION_LAG_THRESHOLDS,
            ),
        ),
        current_tick.show(
            health.counter_totals(current_tick.visible(samples)),
            Panel("total_produced", "total", metric=health.PRODUCED),
            Panel(
                "total_failed",
                "total",
                metric=health.FAILED,
                thresholds=FAILURE_THRESHOLDS,
            ),
            Panel("total_batches", "total", metric=health.BATCHES),
        ),
        current_tick.show(
            health.write_latency_quantiles(current_tick.visible(samples)),
            Panel(
                "write_p99",
                "p99",
                ("instance_id",),
                thresholds=WRITE_P99_SECONDS_THRESHOLDS,
            ),
        ),
    )


def data_quality_dashboard(
    samples: DataFrame, now: datetime, span: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Return dead-letter counts and failure rates over ``span``, plus their totals and the quality score at ``now``."""
    ticks = _TickRange.ending(now, span)
    current_tick = _TickRange.ending(now)
    recent_samples = ticks.visible(samples)
    latest_samples = current_tick.visible(samples)
    dead_letters = health.get_current_samples(
        recent_samples, [health.DEAD_LETTERS]
    ).groupBy("instance_id", "tick")
    return _combine_panels(
        ticks.show(
            dead_letters.agg(F.sum("sample_value").alias("total")),
            Panel(
                "dlq_count", "total", ("instance_id",), thresholds=FAILURE_THRESHOLDS
            ),
            Panel(
                "dlq_size",
                "total",
                ("instance_id",),
                thresholds=FAILURE_THRESHOLDS,
                now_only=True,
            ),
        ),
        ticks.show(
            health.compute_failure_rates(recent_samples),
            Panel("dlq_rate", "failures_per_min", ("instance_id", "event_type")),
        ),
        ticks.show(
            health.throughput(
                recent_samples.filter(
                    col("metric").isin(health.PRODUCED, health.FAILED)
                )
            ),
            Panel("valid_rate", "produced_per_s"),
            Panel("invalid_rate", "invalid_per_s"),
        ),
        current_tick.show(
            health.counter_totals(latest_samples),
            Panel(
                "total_failed",
                "total",
                metric=health.FAILED,
                thresholds=FAILURE_THRESHOLDS,
            ),
        ),
        current_tick.show(
            health.quality_score(latest_samples),
            Panel("quality_score", "score", thresholds=QUALITY_SCORE_THRESHOLDS),
        ),
    )


def ingest_health_dashboard(
    samples: DataFrame,
    end_offsets: DataFrame,
    committed_offsets: DataFrame,
    now: datetime,
    span: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Return end-to-end rates, write latency and topic lag over ``span``, plus rates and active topics at ``now``."""
    ticks = _TickRange.ending(now, span)
    current_tick = _TickRange.ending(now)
    recent_samples = ticks.visible(samples)
    return _combine_panels(
        ticks.show(
            health.throughput(recent_samples),
            Panel("produced", "produced_per_s"),
            Panel("consumed", "consumed_per_s"),
            Panel("producer_throughput", "produced_per_s", now_only=True),
            Panel("consumer_throughput", "consumed_per_s", now_only=True),
            Panel("batches_per_min", "batches_per_min", now_only=True),
        ),
        ticks.show(
            health.write_latency_quantiles(recent_samples),
            *(
                Panel(f"write_{name}", name, ("instance_id",))
                for name in health.LATENCY_QUANTILES
            ),
        ),
        ticks.show(
            lag.topic_lag(
                lag.partition_lag(
                    ticks.visible(end_offsets), ticks.visible(committed_offsets)
                )
            ),
            Panel(
                "topic_lag", "lag_messages", ("topic",), thresholds=TOPIC_LAG_THRESHOLDS
            ),
        ),
        current_tick.show(
            lag.active_topics(current_tick.visible(end_offsets)),
            Panel("active_topics", "topics"),
        ),
    )


def _combine_panels(*panels: DataFrame) -> DataFrame:
    return with_eval_ts(union_by_name(panels))
