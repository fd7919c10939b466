"""Tests for rates, quantiles, lag and log audits: worked examples and SQL parity on irregular time series."""

import random
from datetime import timedelta

import pytest

from shoplake.operators import dashboards, health, lag, logs
from shoplake.operators.series import with_eval_ts
from shoplake.plans import monitoring, monitoring_sql
from tests.helpers import (
    T0,
    assert_same_rows,
    at,
    frame,
    message,
    run_sql,
    sample,
    write_tables,
)


def get_rate_at_t0(spark, *points):
    samples = frame(
        spark, "metric_samples", [sample(health.PRODUCED, *point) for point in points]
    )
    return {
        row.eval_ts: row.rate
        for row in with_eval_ts(health.topic_rates(samples)).collect()
    }.get(T0)


@pytest.mark.parametrize(
    "points, expected",
    [
        pytest.param(
            [(-50, 100), (-35, 130), (-20, 10), (-5, 40)], 70 / 45, id="restart"
        ),
        pytest.param(
            [(-60, 100), (0, 160), (0, 160), (-30, None)], 1, id="both ends count"
        ),
        pytest.param([(-15, 100), (0, 115)], 22.5 / 60, id="series begins"),
        pytest.param(
            [(-45, 1), (-30, 16), (-15, 31), (0, 46)], 46 / 60, id="not below zero"
        ),
        pytest.param(
            [(-43.5, 100), (-28.5, 115), (-13.5, 130)],
            51 / 60,
            id="exactly 1.1 spacings",
        ),
        pytest.param([(-30, 0), (-15, 0)], 0, id="standing still"),
        pytest.param([(-60.001, 1), (-15, 5), (-15, 5)], None, id="one sample"),
    ],
)
def test_counter_rates(spark, points, expected):
    assert get_rate_at_t0(spark, *points) == pytest.approx(expected)


def test_quantiles_are_interpolated_within_buckets(spark):
    histograms = {
        "plain": {"0.1": 50, "0.25": 90, "0.5": 98, "+Inf": 100, "fast": 7},
        "ragged": {"1": 40, "1.0": 60, "2.0": 90, "+Inf": 80},
        "idle": {"0.1": 0, "+Inf": 0},
        "no top": {"0.1": 5, "0.5": 9},
        "only top": {"+Inf": 9},
    }
    rows = [
        sample(
            health.LATENCY_BUCKETS,
            seconds,
            1000 + count * (seconds == 0),
            instance,
            le=le,
        )
        for instance, buckets in histograms.items()
        for le, count in buckets.items()
        for seconds in (-300, 0)
    ]
    assert_same_rows(
        health.write_latency_quantiles(frame(spark, "metric_samples", rows)).drop(
            "tick"
        ),
        [
            ("plain", 0.1, 0.40625, 0.5, "green"),
            ("ragged", 0.5, 0.95, 0.99, "green"),
            ("idle", None, None, None, None),
        ],
    )


def test_alert_episode_spans_multiple_days(spark):
    minutes = range(0, 3000, 5)
    end_offsets = frame(
        spark,
        "end_offsets",
        [
            ("t", 0, at(minutes=m), 10_000 if m in (1500, 2500) else 1000)
            for m in minutes
        ],
    )
    commits = frame(
        spark, "committed_offsets", [("g", "t", 0, at(minutes=m), 0) for m in minutes]
    )
    episodes = lag.find_alert_episodes(lag.partition_lag(end_offsets, commits))
    assert episodes.collect() == [
        ("g", "t", 0, T0, at(minutes=3000), 10_000, at(minutes=1500), "red")
    ]


def test_dashboard_covers_requested_time_range(spark):
    samples = frame(
        spark,
        "metric_samples",
        [sample(health.DEAD_LETTERS, s, v) for s, v in ((-315, 0), (0, 2), (1, 9))],
    )
    assert_same_rows(
        dashboards.data_quality_dashboard(
            samples, at(seconds=14), timedelta(seconds=20)
        ),
        [
            ("dlq_count", "a", at(seconds=-15), 0.0, "green"),
            ("dlq_count", "a", T0, 2.0, "red"),
            ("dlq_size", "a", T0, 2.0, "red"),
        ],
    )


def test_samples_rebuilt_from_logs_yield_throughput_and_latency(spark):
    seconds = range(-900, 1)
    deliveries = [
        message("page.views", second, at(seconds=second))
        for second in seconds
        for _ in range(2)
    ]
    writes = [("a", "page.views", at(seconds=second), 0.2) for second in seconds[::15]]
    samples = logs.metric_samples(
        frame(spark, "topic_messages", deliveries), frame(spark, "write_log", writes)
    )
    assert samples.dtypes == frame(spark, "metric_samples", []).dtypes

    def get_prior_minute_rows(df):
        return [
            row[1:]
            for row in with_eval_ts(df.drop("instance_id")).collect()
            if row.eval_ts == at(minutes=-1)
        ]

    assert_same_rows(
        get_prior_minute_rows(health.throughput(samples)), [(1.0, 2.0, None, 4.0)]
    )
    assert_same_rows(
        get_prior_minute_rows(health.write_latency_quantiles(samples)),
        [(0.175, 0.2425, 0.2485, "green")],
    )


@pytest.fixture(scope="module")
def ragged(tmp_path_factory):
    """Write series with counter resets, duplicates, nulls, long gaps, unexpected labels and grid-aligned samples."""
    rng = random.Random(5)

    def make_points(step):
        seconds, value = rng.randrange(60), 0
        while seconds < 3 * 3600:
            seconds += (
                rng.choice([0.25, 5, 15, 15, 15, 15, 30, 60, 14.75, 300])
                if rng.random() < 0.99
                else 4000
            )
            value = (
                rng.randrange(step)
                if rng.random() < 0.05
                else value + rng.randrange(step)
            )
            yield from [(seconds, None if rng.random() < 0.05 else value)] * rng.choice(
                [1, 1, 2]
            )

    counters = [
        health.PRODUCED,
        health.CONSUMED,
        health.FAILED,
        health.BATCHES,
        health.DEAD_LETTERS,
    ]
    series = [
        (metric, labels)
        for metric in counters
        for labels in ({}, {"topic": ""}, {"le": "x"})
    ]
    series += [
        (health.LATENCY_BUCKETS, {"le": le})
        for le in ("0.5", "1.0", "1", "7.5", "+Inf", None)
    ]
    offsets = [
        rng.choice([0, 65_530, 131_070, 2**33]) + rng.randrange(-9, 9)
        for _ in range(60)
    ]
    return write_tables(
        tmp_path_factory.mktemp("ragged"),
        metric_samples=[
            sample(m, s, v, **labels)
            for m, labels in series
            for s, v in make_points(9)
            if s < 3 * 3600
        ],
        end_offsets=[
            (t, p, at(seconds=s), v)
            for t in "tu"
            for p in (0, 1)
            for s, v in make_points(900)
        ],
        committed_offsets=[
            (g, "t", p, at(seconds=s), v)
            for g in "gh"
            for p in (1, 2)
            for s, v in make_points(500)
        ],
        topic_messages=[
            message(
                rng.choice(["orders.dlq", "page.views"]),
                n,
                at(minutes=rng.randrange(999)),
            )
            for n in offsets
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "topic_rates",
        "quality_score",
        "write_latency_quantiles",
        "counter_totals",
        "hourly_metric_rollup",
        "consumer_lag",
        "lag_alert_episodes",
        "active_topics",
        "counter_samples",
        "rebuild_metric_samples",
        "offset_audit",
        "ingest_health_dashboard",
    ],
)
def test_irregular_series_match_sql(spark, ragged, name):
    _, expected = run_sql(ragged, getattr(monitoring_sql, name.upper()))
    assert expected
    assert_same_rows(getattr(monitoring, name)(spark, ragged), expected)
